"""CSV sources: quoting, line ends, booleans, ranges and rejects.  The file
contents are made up for the tests."""

import os
from decimal import Decimal

from salesstar.sources.csv import load_csv


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(text.encode("utf-8"))
    return path


def test_products_with_doubled_quotes_and_crlf(spark, scratch):
    path = write(scratch, "dim_product.csv",
                 'ProductKey,ProductName,Category,UnitPrice\r\n'
                 '71,"The ""Lark"" kettle",Kitchen,18.40\r\n'
                 '72,"Hooks, ""S""",Garden,4.75\r\n'
                 ',No Key,Screens,1.00\r\n'
                 '4,Cheap,Screens,free\r\n'
                 f'5,{"x" * 101},Screens,2.00\r\n')
    valid, rejected = load_csv(spark, path, "dim_product")
    names = {r["product_key"]: r["product_name"] for r in valid.collect()}
    assert names == {71: 'The "Lark" kettle', 72: 'Hooks, "S"'}
    assert valid.schema["unit_price"].dataType.simpleString() == "decimal(10,2)"
    reasons = {r["product_name"][:6]: r["bad_columns"] for r in rejected.collect()}
    assert reasons == {"No Key": ["product_key"], "Cheap": ["unit_price"], "xxxxxx": ["product_name"]}


def test_calendar_booleans_and_tinyint_ranges(spark, scratch):
    path = write(scratch, "dim_date.csv",
                 "DateKey,FullDate,Day,Month,Year,MonthName,DayName,Quarter,IsWeekday\n"
                 "20240102,2024-01-02,2,1,2024,January,Tuesday,1,1\n"
                 "20240106,2024-01-06,6,1,2024,January,Saturday,1,0\n")
    valid, rejected = load_csv(spark, path, "dim_date")
    assert {r["date_key"]: r["is_weekday"] for r in valid.collect()} == {20240102: True, 20240106: False}
    assert rejected.count() == 0
    fact = write(scratch, "fact_sales.csv",
                 "h1,h2,h3,h4,h5,h6,h7,h8,h9,h10,h11,h12,h13,h14,h15\n"
                 "1,20240102,20240110,1,1,Standard,COD,1,10.00,0,0.00,10.00,6.00,4.00,200\n"
                 "2,20240102,20240110,1,1,Standard,COD,1,10.00,0,0.00,10.00,6.00,4.00,256\n"
                 "3,20240102,20240110,1,1,Standard,COD,1,10.00,0,0.00,10.00,6.00,4.00,-1\n")
    valid, rejected = load_csv(spark, fact, "fact_sales")
    assert [r["ship_days"] for r in valid.collect()] == [200]
    assert {r["order_id"]: r["bad_columns"] for r in rejected.collect()} == {"2": ["ship_days"], "3": ["ship_days"]}
    assert valid.collect()[0]["unit_price"] == Decimal("10.00")


def test_header_only_gives_empty_typed_table(spark, scratch):
    path = write(scratch, "dim_customer.csv", "CustomerKey,CustomerName,Segment,Region,City\r\n")
    valid, rejected = load_csv(spark, path, "dim_customer")
    assert valid.count() == 0 and rejected.count() == 0
    assert [f.name for f in valid.schema] == ["customer_key", "customer_name", "segment", "region", "city"]


def test_load_star_from_csv_files(spark, scratch):
    from salesstar.plans.loading import load_star
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    write(src, "dim_product.csv", "k,n,c,p\n1,Alpha,Tools,100.00\n2,Beta,,5.00\n")
    write(src, "dim_customer.csv", "k,n,s,r,c\n1,Sam Lee,Consumer,North,Avon\n")
    write(src, "dim_date.csv", "a,b,c,d,e,f,g,h,i\n20230115,2023-01-15,15,1,2023,January,Sunday,1,0\n")
    write(src, "dim_shipping.csv", "a,b\n1,Standard\n2,Express\n")
    write(src, "fact_sales.csv", "h\n1,20230115,20230116,1,1,Standard,COD,2,100.00,0,0.00,200.00,120.00,80.00,1\n")
    out = load_star(spark, src, os.path.join(scratch, "star"), source_format="csv",
                    file_names={"dim_ship_mode": "dim_shipping.csv"})
    got = {r["table_name"]: (r["loaded_rows"], r["rejected_rows"]) for r in out.collect()}
    assert got == {"dim_product": (1, 1), "dim_customer": (1, 0), "dim_date": (1, 0), "dim_ship_mode": (2, 0),
                   "fact_sales": (1, 0)}
    fact = spark.read.parquet(os.path.join(scratch, "star", "fact_sales"))
    assert [r["order_year"] for r in fact.collect()] == [2023]


def test_text_stays_as_delivered_and_surplus_fields_are_rejected(spark, scratch):
    path = write(scratch, "dim_ship_mode.csv",
                 "k,m\n 1 ,  Barge \n2,Tram,extra,more\n3,Cart,\n4\n5," + " " * 28 + "Van\n6,Sled\n")
    valid, rejected = load_csv(spark, path, "dim_ship_mode")
    assert {r["ship_mode_key"]: r["ship_mode"] for r in valid.collect()} == {1: "  Barge ", 6: "Sled"}
    assert {r["ship_mode_key"]: r["bad_columns"] for r in rejected.collect()} == {
        "2": ["surplus fields"], "3": ["surplus fields"], "4": ["ship_mode"], "5": ["ship_mode"]}


def test_staged_text_is_parsed_once(spark, scratch):
    path = write(scratch, "dim_ship_mode.csv", "ShipModeKey,ShipMode\n1,Express\nx,Standard\n")
    valid, rejected = load_csv(spark, path, "dim_ship_mode", staging=f"{scratch}/staging")
    assert [tuple(r) for r in valid.collect()] == [(1, "Express")]
    assert [tuple(r) for r in rejected.collect()] == [("x", "Standard", ["ship_mode_key"])]
    assert not any(file.endswith(".csv") for df in (valid, rejected) for file in df.inputFiles())
