r"""Personal data and other identifiers in text, found by patterns and by bootstrapped contexts.

Strict patterns find e-mail addresses, IP addresses, payment cards, phone numbers and long access
tokens. These seeds then teach the contexts in which identifiers stand: the words just before a match
form a lexical pattern, and patterns and the strings they introduce form a graph. In each round a
pattern scores by the share of known identifiers among its strings, and a string by the patterns that
introduce it. Strings that only high-scoring patterns explain are identifiers the seeds never saw. An
identifier counts wherever it stands, and an access token needs no context.

Everything runs in DataFrame expressions. Regular expressions avoid backtracking, so a text of any
length takes time in proportion to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import documents
from courtline.plans.storage import materialize

#: Patterns of the seed kinds, in the order in which spans at one place are listed. A match starts where
#: the last one ended or where no character before it could belong to it.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Long runs in which letters and digits alternate, as in access tokens: seeds that are not counted as personal data.
TOKEN = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+(?:[0-9]++[A-Za-z]++){6})[A-Za-z0-9]{32,}+"
#: Strings that may be identifiers: eight characters or more without a space, at least four of them digits.
CANDIDATE = r"(?:\G|(?<![A-Za-z0-9._%+@-]))(?=[A-Za-z._%+@-]*+(?:[0-9][A-Za-z._%+@-]*+){4})[A-Za-z0-9][A-Za-z0-9._%+@-]{6,}+(?<![.-])"
#: Valid parts of an IP address.
IP_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})([.]|$)){4}$"
#: Characters of text before a match from which its context is taken.
CONTEXT_CHARS = 40
ROUNDS = 3
#: Strings that a pattern must outnumber before its share of known identifiers counts in full.
PRIOR = 2.0
ACCEPTED = 0.8
MENTION = "array<struct<kind: string, start: int, end: int, value: string, before: string>>"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost matches of a pattern in a text, with code-point offsets and the text before each.

    Matches are set between two control characters and the text is split there; those characters are
    first replaced in the text, one for one.
    """
    marked = F.regexp_replace(F.translate(text, "\x01\x02", "\x03\x03"), f"({pattern})", "\x01$1\x02")
    parts = F.split(marked, "[\x01\x02]")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("inside"), F.array().cast(MENTION).alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        match = F.struct(F.lit(kind).alias("kind"), state["at"].alias("start"), end.alias("end"), part.alias("value"), state["before"].alias("before"))
        return F.struct(end.alias("at"), F.substring(part, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"), (~state["inside"]).alias("inside"),
                        F.when(state["inside"], F.concat(state["found"], F.array(match))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, start, step, lambda state: state["found"])
    return F.when(F.size(parts) > 1, found).otherwise(F.array().cast(MENTION))


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, digit).otherwise(F.floor(digit / 5).cast("int") + digit * 2 % 10)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def seed_mentions(text: Column) -> Column:
    """Valid matches of all seed kinds except tokens, ordered by start and then kind."""
    digits = lambda x: F.regexp_replace(x["value"], "[^0-9]", "")
    valid = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: x["value"].rlike(IP_PARTS),
        "card": lambda x: F.when(F.length(digits(x)).between(14, 19), passes_luhn(digits(x))).otherwise(False),
        "phone": lambda x: F.length(digits(x)).between(10, 15),
    }
    found = F.concat(*(F.filter(matches(text, pattern, kind), valid[kind]) for kind, pattern in KINDS.items()))
    rank = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)))
    keyed = F.array_sort(F.transform(found, lambda x: F.struct(x["start"].alias("start"), rank[x["kind"]].alias("rank"), x.alias("mention"))))
    return F.transform(keyed, lambda x: x["mention"])


def context(before: Column) -> Column:
    """Lexical pattern of the text before a match: its last two words in lower case, digits as 0."""
    last = F.regexp_extract(before, r"(\S{0,20}\s{0,2}\S{1,20}\s{0,2})$", 1)
    return F.regexp_replace(F.lower(last), "[0-9]", "0")


def mentions(docs: DataFrame, carried: list[str]) -> DataFrame:
    """Seeds and candidates of each row: ``row_id``, the ``carried`` columns as ``row``, ``seeds``, and ``others`` that overlap no seed."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*carried).alias("row"), text.alias("text")).withColumn("row_id", F.monotonically_increasing_id())
    rows = rows.select("row_id", "row", seed_mentions(F.col("text")).alias("seeds"),
                       F.when(F.col("text").rlike("[0-9]"), matches(F.col("text"), CANDIDATE, "found")).otherwise(F.array().cast(MENTION)).alias("others"))
    clear = lambda x: ~F.exists("seeds", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))
    return rows.withColumn("others", F.filter("others", clear))


def is_token(value: Column) -> Column:
    """Whether a whole string is an access token."""
    return value.rlike(f"^{TOKEN}$")


def discovered(found: DataFrame, rounds: int = ROUNDS, accepted: float = ACCEPTED) -> DataFrame:
    """Strings beyond the seeds that are identifiers by their contexts: ``value``, each once.

    ``found`` is the output of :func:`mentions`. Pairs of pattern and string count once however often they occur.
    """
    spark = found.sparkSession
    seeds = found.select(F.explode("seeds").alias("m"), F.lit(True).alias("known"))
    others = found.select(F.explode("others").alias("m")).select("m", is_token(F.col("m.value")).alias("known"))
    pairs = seeds.union(others).select(context(F.col("m.before")).alias("pattern"), F.col("m.value").alias("value"), "known").where("pattern != ''")
    graph = materialize(spark, pairs.groupBy("pattern", "value").agg(F.max("known").alias("known")), "identifier_contexts")
    belief = graph.select("pattern", "value", "known", F.col("known").cast("double").alias("belief"))
    for _ in range(rounds):
        scores = belief.groupBy("pattern").agg((F.sum("belief") / (F.count("*") + PRIOR)).alias("score")).where("score >= 0.5")
        doubt = F.exp(F.sum(F.log1p(-F.col("score"))))
        values = graph.where("NOT known").join(scores, "pattern").groupBy("value").agg((1 - doubt).alias("new"))
        belief = graph.join(values, "value", "left").select("pattern", "value", "known", F.when(F.col("known"), 1.0).otherwise(F.coalesce("new", F.lit(0.0))).alias("belief"))
        belief = materialize(spark, belief, "identifier_beliefs")
    return belief.where(F.col("belief") >= accepted).select("value").distinct()


def find_personal_data(docs: DataFrame, carried: list[str]) -> DataFrame:
    """``row`` (a struct of the ``carried`` columns), ``seeds`` and ``found`` (identifiers discovered by context) of every row.

    Null and empty texts have no spans; repeated rows are treated each on their own; an empty table gives no rows.
    """
    rows = materialize(docs.sparkSession, mentions(docs, carried), "identifier_mentions")
    others = rows.select("row_id", F.explode("others").alias("m")).withColumn("value", F.col("m.value"))
    tokens = others.where(is_token(F.col("value"))).select("row_id", "m")
    by_context = others.where(~is_token(F.col("value"))).join(discovered(rows), "value", "left_semi").select("row_id", "m")
    found = tokens.union(by_context).groupBy("row_id").agg(F.array_sort(F.collect_list("m")).alias("found"))
    none = F.array().cast(MENTION)
    plain = rows.where("size(others) = 0").select("row", "seeds", none.alias("found"))
    return plain.union(rows.where("size(others) > 0").join(found, "row_id", "left").select("row", "seeds", F.coalesce("found", none).alias("found")))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans are all covered. Other columns, and null texts, stay as they are.
    """
    text = F.col("row.text")

    def cover(state: Column, span: Column) -> Column:
        piece = F.concat(F.substr(text, state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"])), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span["end"] > state["at"], F.struct(span["end"].alias("at"), F.concat(state["parts"], F.array(piece)).alias("parts"))).otherwise(state)

    spans = F.array_sort(F.transform(F.concat("seeds", "found"), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    covered = F.aggregate(spans, start, cover, lambda x: F.concat(F.array_join(x["parts"], ""), F.substr(text, x["at"] + 1, F.length(text))))
    covered = F.when(F.size("seeds") + F.size("found") > 0, covered).otherwise(text)
    return find_personal_data(docs, docs.columns).select(*(covered.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    found = find_personal_data(documents(spark, data_dir), ["doc_id"])
    counts = [_count("seeds", kind).alias(f"n_{kind}") for kind in KINDS]
    everything = F.transform(F.array_sort(F.transform(F.concat("seeds", "found"), lambda x: F.struct(
        x["start"].alias("start"), F.array_position(F.array(*map(F.lit, [*KINDS, "found"])), x["kind"]).alias("rank"), x.alias("m")))), lambda x: x["m"])
    return found.select("row.doc_id", *counts, F.sha2(span_list(F.col("seeds")).cast("binary"), 256).alias("base_sha256"), span_list(everything).alias("spans"))
