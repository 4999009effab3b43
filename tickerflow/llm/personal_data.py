"""Personal data in texts: checked formats, and look-alikes that boosted trees accept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerflow.llm.frames import stored
from tickerflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Formats of the kinds.  Runs are possessive and start at their first character, so that the time
#: stays linear in the length of a text.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What might be personal data at all: anything around an @, and any longer number.
ADDRESS_LIKE = r"(?:(?<![^\s@<>,;:\x22])|\G)[^\s@<>,;:\x22]++@[^\s@<>,;:\x22]++"
NUMBER_LIKE = r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
#: What a text must have for a pattern to match at all.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "address": "@", "number": "[0-9]"}
#: Candidates that the trees are fitted on at most, of each kind and label.
FIT_CANDIDATES = 500
TREES, DEPTH = 10, 3
#: A candidate is accepted at this share of the mean score of checked personal data of its kind.
ACCEPT = 0.7
CUES = r"(?i)(?:mail|phone|tel|call|fax|mobile|contact|card|visa|ip|host|server|address)\W*$"


def _matches(text: Column, name: str, pattern: str, sign: str) -> list[Column]:
    """All matches of a pattern and the text between them; neither is searched for where the text lacks ``sign``."""
    possible = text.rlike(sign)
    found = F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    gaps = F.when(possible, F.split(text, pattern, -1)).otherwise(F.array().cast("array<string>"))
    return [found.alias(f"{name}_found"), gaps.alias(f"{name}_gaps")]


def _spans(name: str) -> Column:
    """The matches of a pattern, from left to right: start, end, the match, and what stands around it."""
    found, gaps = F.col(f"{name}_found"), F.col(f"{name}_gaps")
    parts = F.zip_with(
        F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))
    )
    parts = F.zip_with(
        parts,
        F.slice(gaps, 2, F.size(found)),
        lambda p, after: F.struct(p["gap"].alias("gap"), p["match"].alias("match"), F.substring(after, 1, 1).alias("after")),
    )
    shape = "array<struct<start:int,end:int,match:string,before:string,after:string>>"

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["match"])
        span = F.struct(
            start.alias("start"), end.alias("end"), part["match"].alias("match"),
            F.right(part["gap"], F.lit(16)).alias("before"), part["after"].alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(shape).alias("spans"))
    return F.aggregate(parts, start, add, lambda s: s["spans"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _passes(kind: str, match: Column) -> Column:
    """The check that a match of a kind's format must pass."""
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.char_length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))
    if kind == "card":
        digits = F.split(F.reverse(_digits(match)), "")
        values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0)))
        luhn = F.aggregate(values, F.lit(0), lambda s, x: s + x) % 10 == 0
        return F.when(F.char_length(_digits(match)).between(16, 19), luhn).otherwise(False)
    if kind == "phone":
        return F.char_length(_digits(match)).between(8, 15)
    return F.lit(True)


def _candidate_kind(match: Column) -> Column:
    digits = F.char_length(_digits(match))
    return (
        F.when(F.contains(match, F.lit("@")), "email")
        .when(match.rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
        .when((digits >= 13) & ~match.rlike(r"[().]"), "card")
        .otherwise("phone")
    )


def _features(span: Column) -> list[Column]:
    """Format and context of a candidate."""
    match = span["match"]
    digits = F.char_length(_digits(match))
    groups = F.split(match, "[^0-9]+")
    kind = _candidate_kind(match)
    return [c.cast("double") for c in (
        F.when(kind == "email", 0).when(kind == "ip", 1).when(kind == "card", 2).otherwise(3),
        digits,
        F.char_length(match) - digits,
        F.size(groups),
        F.array_max(F.transform(groups, lambda g: F.char_length(g))),
        F.char_length(F.regexp_replace(match, r"[^.]+", "")),
        F.char_length(F.regexp_replace(F.substring_index(match, "@", -1), r"[^.]+", "")),
        F.when(span["before"].rlike(r"\+$"), 1).otherwise(0),
        F.when(span["before"].rlike(r"[\p{L}0-9=_-]$"), 1).otherwise(0),
        F.when(span["after"].rlike(r"[\p{L}0-9_-]"), 1).otherwise(0),
        F.when(span["before"].rlike(CUES), 1).otherwise(0),
    )]


def _tree(node, values: Column) -> Column:
    """A fitted tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(values[split.featureIndex()] <= split.threshold(), _tree(node.leftChild(), values)).otherwise(
        _tree(node.rightChild(), values)
    )


def _score(model: GBTClassificationModel) -> Callable[[Column], Column]:
    """The probability that a fitted model gives, as an expression of a feature array."""
    def score(values: Column) -> Column:
        margin = F.lit(0.0)
        for weight, tree in zip(model.treeWeights, model.trees):
            margin = margin + weight * _tree(tree._call_java("rootNode"), values)
        return 1 / (1 + F.exp(-2 * margin))

    return score


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _with_spans(docs: DataFrame) -> DataFrame:
    """The checked spans of each kind, and all candidates, of each document.

    Stored, since later expressions refer to them once per candidate.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = FORMATS | {"address": ADDRESS_LIKE, "number": NUMBER_LIKE}
    found = docs.select("doc_id", *[c for name, pattern in patterns.items() for c in _matches(text, name, pattern, SIGNS[name])])

    def valid(kind: str) -> Column:
        return F.filter(_spans(kind), lambda s: _passes(kind, s["match"])).alias(f"_{kind}")

    spans = stored(found.select("doc_id", *map(valid, KINDS), _spans("address").alias("_address"), _spans("number").alias("_number")), "spans")
    return spans.withColumn("_checked", F.concat(*[F.col(f"_{k}") for k in KINDS]))


def fit_candidates(marked: DataFrame) -> tuple[Callable[[Column], Column], dict[str, float]] | None:
    """Fit trees that tell checked personal data from other candidates.

    Checks are strict, so an unconfirmed candidate may still be personal data:
    a score counts relative to the mean score of all confirmed ones of its
    kind.  The trees see a bounded sample of different texts of each kind and
    label, so neither frequent kinds nor copies push others out.  Returns the
    scorer and the least score for each kind that has confirmed candidates, or
    None where all candidates are of one class.
    """
    spans = marked.select(F.explode_outer(F.concat("_address", "_number")).alias("span"), "_checked").where("span IS NOT NULL")
    rows = spans.select(
        _candidate_kind(F.col("span.match")).alias("kind"),
        F.array(*_features(F.col("span"))).alias("values"),
        _overlaps(F.col("span"), F.col("_checked")).cast("double").alias("label"),
        F.xxhash64("span.match").alias("match"),
        F.xxhash64("span").alias("place"),
    )
    group = ["kind", "label"]
    different = rows.groupBy(*group, "match").agg(F.min(F.struct("place", "values")).alias("one"))
    drawn = F.row_number().over(Window.partitionBy(*group).orderBy("match"))
    sample = different.select(*group, "match", "one.values", drawn.alias("drawn")).where(F.col("drawn") <= FIT_CANDIDATES)
    sample = stored(sample.orderBy(*group, "match").coalesce(1), "candidates")
    if sample.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, featuresCol="features")
    model = trees.fit(sample.select("label", array_to_vector("values").alias("features")))
    score = _score(model)
    means = rows.where("label = 1").groupBy("kind").agg(F.avg(score(F.col("values"))).alias("mean"))
    return score, {r["kind"]: ACCEPT * r["mean"] for r in means.collect()}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail addresses, IP addresses, payment cards and phone numbers.

    Whatever matches a format and passes its check is personal data.  Looser
    patterns propose more candidates, and boosted trees accept those that look
    and stand like the checked ones.

    Returns (doc_id, checked, spans), one row for each row: arrays of (kind,
    start, end) in characters, end exclusive, by kind as in ``KINDS`` and then by
    start.  Null and empty texts have none.  Columns other than doc_id and text
    are ignored.
    """
    marked = _with_spans(docs)
    fitted = fit_candidates(marked)

    def named(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("order"), s["start"].alias("start"), s["end"].alias("end")))

    checked = F.concat(*[named(k, F.col(f"_{k}")) for k in KINDS])
    marked = marked.withColumn("_more", F.array().cast("array<struct<order:int,start:int,end:int>>"))
    if fitted:
        score, least = fitted

        def accepted(spans: str, others: Column) -> Column:
            free = F.filter(spans, lambda s: ~_overlaps(s, others))
            scored = F.transform(free, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.array(*_features(s)).alias("v")))

            def enough(s: Column) -> Column:
                bound = F.element_at(F.array(*[F.lit(least.get(k, 2.0)) for k in KINDS]), s["v"][0].cast("int") + 1)
                return score(s["v"]) >= bound

            return F.transform(F.filter(scored, enough), lambda s: F.struct(s["v"][0].cast("int").alias("order"), s["start"].alias("start"), s["end"].alias("end")))

        marked = marked.withColumn("_more", accepted("_address", F.col("_checked")))
        marked = marked.withColumn("_more", F.concat("_more", accepted("_number", F.concat(
            F.transform("_checked", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))),
            F.transform("_more", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))),
        ))))

    def kinds(spans: Column) -> Column:
        name = F.array(*map(F.lit, KINDS))
        return F.transform(F.array_sort(spans), lambda s: F.struct(F.element_at(name, s["order"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return marked.select("doc_id", kinds(checked).alias("checked"), kinds(F.concat(checked, F.col("_more"))).alias("spans"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("checked"), 256).alias("base_sha256"), listed("spans").alias("spans"))
