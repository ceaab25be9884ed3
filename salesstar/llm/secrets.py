"""Secrets in versioned texts, each distinct content scanned once.

A ledger remembers which content (by its SHA-256 digest) was scanned under
which version of the rules, and what was found.  Only pairs of content and
rule version that the ledger lacks are scanned; the findings are then joined
back to every version that has the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern whose leftmost matches, one after the other, are candidates.

    ``least`` is the number of characters that group ``group`` needs.
    """
    kind: str
    pattern: str
    group: int
    least: int


# Assigned passwords and keys, access key ids and long hexadecimal strings.
# Runs too short to count cannot hide a longer one, so the last two patterns
# ask for the full length at once.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
# A private key block ends with its END line or, if that is missing, with its last
# base64.  Line ends may be written as \n, as in JSON.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
               r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
               r"|(?:(?:\s|\\[nrt])*+(?:(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\r\n\\]*+"
               r"|[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?=[\r\n\\]|\z)))*+)")
# Private key blocks and signed web tokens.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY, 0, 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
)
RULES = BASE_RULES + MORE_RULES
RULE_VERSION = "1.1"


SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of one rule as (start, rank, kind, end), in code points, end exclusive.

    The texts between matches and the matches themselves alternate, so their
    running lengths are the positions.
    """
    state_type = f"struct<at:int,spans:{SPANS}>"
    none = F.array().cast(SPANS)
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"))

    def advance(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["before"])
        end = start + F.coalesce(F.length(step["match"]), F.lit(0))
        long_enough = F.length(F.regexp_extract(step["match"], rule.pattern, rule.group)) >= rule.least
        span = F.array(F.struct(start, F.lit(rank), F.lit(rule.kind), end)).cast(SPANS)
        return F.struct(end.alias("at"), F.concat(state["spans"], F.when(long_enough, span).otherwise(none))
                        .alias("spans")).cast(state_type)

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans")).cast(state_type)
    located = F.aggregate(steps, begin, advance, lambda state: state["spans"])
    # Most texts have no match: one search spares them the rest.
    return F.when(text.rlike(rule.pattern), located).otherwise(none)


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES, rule_version: str = RULE_VERSION) -> DataFrame:
    """Ledger entries of distinct contents (``blob``, ``text``), found under ``rules``."""
    found = F.array_sort(F.concat(*(_spans(F.col("text"), rule, rank) for rank, rule in enumerate(rules))))
    return blobs.select("blob", F.lit(rule_version).alias("rule_version"), found.alias("spans"))


def extend_ledger(versions: DataFrame, ledger: DataFrame | None = None, text: str = "text",
                  rules: tuple[Rule, ...] = RULES, rule_version: str = RULE_VERSION) -> DataFrame:
    """Entries for the contents of ``versions`` that ``ledger`` lacks under ``rule_version``."""
    content = F.coalesce(F.col(text), F.lit(""))
    blobs = versions.select(F.sha2(content.cast("binary"), 256).alias("hex"), content.alias("text"))
    blobs = blobs.select(F.unhex("hex").alias("blob"), "text")
    blobs = blobs.dropDuplicates(["blob"])
    if ledger is not None:
        seen = ledger.filter(F.col("rule_version") == rule_version).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    return scan(blobs, rules, rule_version)


def update_stored_ledger(versions: DataFrame, path: str, text: str = "text", rules: tuple[Rule, ...] = RULES,
                         rule_version: str = RULE_VERSION) -> DataFrame:
    """The ledger stored at ``path``, once it has entries for all contents of ``versions``.

    Contents that an earlier run has scanned under ``rule_version`` are not
    scanned again.  Without a ledger at ``path`` a new one begins there.
    """
    spark = versions.sparkSession
    schema = f"blob binary, rule_version string, spans {SPANS}"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    extend_ledger(versions, stored, text, rules, rule_version).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def with_secrets(versions: DataFrame, ledger: DataFrame, text: str = "text",
                 rule_version: str = RULE_VERSION, all_scanned: bool = False) -> DataFrame:
    """``versions`` with ``spans``: what the ledger found in their content, in order of start.

    Null texts count as empty and have no spans; versions with the same
    content share its findings; a content without an entry has null spans.
    If the ledger is known to have ``all_scanned``, only its entries with
    findings are joined.  Columns ``spans`` and ``blob`` are replaced.
    """
    entries = ledger.filter(F.col("rule_version") == rule_version)
    if all_scanned:
        entries = entries.filter(F.size("spans") > 0)
    # Runs at the same time may both have entered a content.
    known = entries.select("blob", "spans").dropDuplicates(["blob"])
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))
    joined = versions.drop("spans", "blob").withColumn("blob", digest).join(known, "blob", "left")
    none = F.array() if all_scanned else F.lit(None)
    return joined.withColumn("spans", F.coalesce("spans", none.cast(SPANS))).drop("blob")


def redact(versions: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``versions`` (with ``spans``) with every span of the text replaced by ``mark``; overlapping ones by one mark."""
    whole = F.col(text)
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")).cast("struct<at:int,kept:string>")

    def cut(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        before = F.substring(whole, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(state["kept"], before, F.lit(mark))).otherwise(state["kept"]).alias("kept")
                        ).cast("struct<at:int,kept:string>")

    rest = lambda state: F.concat(state["kept"], F.substring(whole, state["at"] + 1, F.length(whole)))
    return versions.withColumn(text, F.when(F.size("spans") > 0, F.aggregate("spans", begin, cut, rest)).otherwise(whole))
