"""Entry points: each takes ``(spark, path)``, ``path`` holding the tables as ``{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesstar.llm import (bpe, decontaminate, html_text, packing, repeats, secrets, simhash, top_k, toxicity, url_filter,
                           whitening)
from salesstar.llm.url_filter import UrlRule

TOXIC_FROM = 0.7
URL_RULES = [UrlRule("org/", "allow"), UrlRule("example.org/es/", "block"), UrlRule("example.org/en/1", "block"),
             UrlRule("com/fr/", "allow"), UrlRule("com/de/", "block")]
# Hosts with one of these as a whole word serve as examples of rejected URLs.
REJECTED_HOST_WORDS = "ads|adserver|adult|adverts|bets|casino|pills|porn|spam"


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, told by their id, from whose labels nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, path: str, docs: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(docs, table(spark, path, "labels").filter(~held_out()))


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = table(spark, path, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(spark, path, docs), keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
                         F.col("toxicity_evidence").alias("evidence"))


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, path, "documents"))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = table(spark, path, "documents").select("doc_id", "text")
    return bpe.token_digests(docs, bpe.read_ranks())


def benchmark_contamination(spark: SparkSession, path: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items."""
    docs = table(spark, path, "documents").select("doc_id", "text")
    marked = decontaminate.mark_items(docs, table(spark, path, "benchmark"))
    n_hit = F.aggregate("hit_runs", F.lit(0).cast("bigint"), lambda n, run: n + run[1] - run[0])
    return marked.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
                         F.sha2(F.concat_ws(",", "hit_items").cast("binary"), 256).alias("items_sha256"),
                         (n_hit > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, path: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in every document: counts per kind and the spans' positions.

    With a ``ledger_path`` the ledger of scanned texts is kept there, and only
    texts that it lacks are scanned; without one every text is.
    """
    docs = table(spark, path, "documents").select("doc_id", "text")
    ledger = secrets.update_stored_ledger(docs, ledger_path) if ledger_path else secrets.extend_ledger(docs)
    found = secrets.with_secrets(docs, ledger, all_scanned=True).drop("text")
    base = F.filter("spans", lambda s: s["rank"] < len(secrets.BASE_RULES))
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    counts = [count(rule.kind) for rule in secrets.BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def url_example(host: Column, ruled: Column) -> Column:
    """Whether a URL is an example to accept (true) or to reject (false); null if it is neither.

    Hosts with a telling word inside another one may be of either kind.
    """
    return (F.when(host.rlike(f"(^|[^a-z])({REJECTED_HOST_WORDS})([^a-z]|$)"), F.lit(False))
            .when(~host.rlike(REJECTED_HOST_WORDS) & (F.coalesce(ruled, F.lit("allow")) == "allow"), F.lit(True)))


def url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Verdict on every page's URL, by rule or else by the language models.

    Examples to reject are the hosts with telling words, examples to accept
    all others but doubtful ones and those that a rule blocks: rules block
    whole sections of otherwise good hosts.
    """
    host, url_path = url_filter.host_and_path(F.col("url"))
    pages = table(spark, path, "pages").select("page_id", host.alias("host"), url_path.alias("path"))
    judged = pages.select("*", *(url_filter.first_rule(URL_RULES, F.col("host"), F.col("path"), value).alias(name)
                                 for name, value in (("rule", lambda r: r.place), ("ruled", lambda r: r.verdict))))
    scored = url_filter.with_url_scores(judged, url_example(F.col("host"), F.col("ruled")), F.concat("host", "path"))
    by_model = F.when(F.col("url_score") >= 0.5, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_model).alias("verdict"), "url_score")


def finite(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others, in units of 1/1024."""
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = (table(spark, path, "embeddings").filter(finite("embedding"))
               .select(F.col("vec_id").alias("id"), whole.alias("vector")))
    return top_k.top_inner_products(vectors, "id % 100 = 0")


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = html_text.extract_text(table(spark, path, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def repeated_text(spark: SparkSession, path: str) -> DataFrame:
    """Bytes of every document that also occur elsewhere in strings of 200, and a digest of the rest."""
    found = repeats.with_repeats(table(spark, path, "documents"))
    return repeats.removal_digests(found).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack(table(spark, path, "documents"), packing.read_tokenizer(), keep_tokens=False)


def whitened_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Up to 16 whitened components of every embedding, in units of 1/64, with figures of the fit.

    ``deviation`` is the squared distance from the mean times the square of ``n``,
    null if that is beyond a bigint.
    """
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")) + 1_000_000)
    vectors = table(spark, path, "embeddings").filter(finite("embedding")).select("vec_id", whole.alias("vector"))
    fitted = whitening.fit(vectors)
    if fitted is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    n, sums = F.lit(fitted.n), F.lit(fitted.sums.tolist())
    apart = F.zip_with("vector", sums, lambda x, s: n * x - s)
    squared = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.lit((fitted.variances / fitted.total_variance).tolist())
    return (whitening.whiten(vectors, fitted).filter("whitened is not null")
            .select("vec_id", squared.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), n.cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))
