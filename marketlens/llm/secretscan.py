"""Finds credentials in texts and sorts out false alarms with a random forest.

A finding is a run of 16 or more key characters with a digit, a key in an
issuer's format, or any value assigned to a name such as ``password``.  The forest
judges its length, its changes between kinds of characters, how much of it
common words cover, whether it looks like a path, and the words before it.
All of it runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shared_dir

RUN = r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}"
CONTEXT = 40

# Word parts that are common in names, paths and prose but not in random keys.
COMMON = ("the", "and", "ing", "ion", "ent", "for", "with", "that", "from", "http", "www", "com", "org", "html", "data",
          "file", "user", "test", "name", "page", "image", "index", "version", "license", "example", "content", "date",
          "required", "optional", "string", "none", "null", "true", "false", "your")
# Names to which credentials are assigned.
NAMES = "passwd|password|pwd|passphrase|secret|token|api[_-]?key|access[_-]?key|auth|credential|bearer"
# What stands between such a name and its value, but for a quotation mark.
ASSIGNS = r"[\"'\]]{0,2}+\s*+[=:]{1,2}+>?+\s*+"
# A value in quotation marks, or up to a gap or the next setting, without closing punctuation.
ASSIGNED = (rf"(?i)(?:{NAMES}){ASSIGNS}(?:\"[^\"\r\n]+(?=\")|'[^'\r\n]+(?=')|"
            r"[\"']?+[^\s\"']\S*?(?=[.,;:)\]}>\"']{0,3}(?:\s|$)|[&;,][\w.-]{1,40}[=:]))")
# Formats in which issuers write their keys.
ISSUED = (r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]+|"
          r"sk_live_[0-9A-Za-z]+|AIza[0-9A-Za-z_\-]{35})(?![A-Za-z0-9])")

WHOLE_WORD = 8  # Shorter values are masked only where they stand alone.
FEATURES = ["size", "changes", "covered", "digits", "upper", "path", "named", "assigned"]


def _places(text: Column, pattern: str, lead: str = "") -> Column:
    """(start, value) of every match of ``pattern``, from the lengths of the matches and of the gaps between them.

    ``lead`` matches what comes before the value in a match.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values,
                       lambda gap, value: F.length(gap) + F.length(value))
    ends = F.aggregate(steps, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def place(match: Column, end: Column) -> Column:
        value = F.regexp_replace(match, lead, "") if lead else match
        return F.struct((end - F.length(value)).alias("start"), value.alias("value"))

    return F.when(F.size(values) > 0, F.zip_with(values, F.slice(ends, F.lit(2), F.size(values)), place)).otherwise(
        F.array().cast("array<struct<start:int,value:string>>"))


def findings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document and place of a candidate: key, text_hash, ``start`` (from 0), value and ``before``."""
    whole = docs[text]
    places = F.array_distinct(F.concat(_places(whole, RUN), _places(whole, ISSUED), _places(
        whole, ASSIGNED, rf"(?i)^(?:{NAMES}){ASSIGNS}[\"']?+")))
    rows = docs.select(docs[key].alias("key"), whole.alias("text"), places.alias("places"))
    return rows.where(F.size("places") > 0).select("key", F.xxhash64("text").alias("text_hash"), F.explode(
        F.transform("places", lambda p: F.struct(
            p["start"].alias("start"), p["value"].alias("value"),
            F.right(F.substring(F.col("text"), F.lit(1), p["start"]), F.lit(CONTEXT)).alias("before")))).alias("f")).select(
        "key", "text_hash", "f.*")


def describe(found: DataFrame) -> DataFrame:
    """Adds the columns that the forest judges."""
    value, size = F.col("value"), F.length("value")

    def share(kept_out: str) -> Column:
        return (size - F.length(F.regexp_replace(value, kept_out, ""))) / size

    return found.withColumns({
        "size": size.cast("double"),
        "changes": F.length(F.regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x")) / size,
        "covered": share(f"(?i)({'|'.join(COMMON)})"),
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "path": (value.contains("/") | F.col("before").rlike(r"[./]$")).cast("double"),
        "named": F.col("before").rlike(f"(?i)({NAMES})").cast("double"),
        "assigned": F.col("before").rlike(r"[=:]>?\s*[\"']?$").cast("double"),
    })


def format_label() -> Column:
    """1 for described findings whose form shows a secret, 0 for clear false alarms, null for the others.

    Keys in an issuer's format, and values assigned to a name such as
    ``password``, are secrets.  Values mostly made of common words are not,
    nor are plain numbers.  An assigned number, and a plain word after a
    colon, which may be prose, can be either.
    """
    value, before = F.col("value"), F.col("before")
    assigned = before.rlike(f"(?i)({NAMES}){ASSIGNS}[\"']?$")
    number = value.rlike("^[0-9_/+-]+$")
    prose = value.rlike(r"^\p{L}\p{Ll}*$") & before.rlike(r":\s*$")
    return F.when(value.rlike(f"^{ISSUED}$"), 1.0).when((F.col("covered") > 0.5) | (number & ~assigned), 0.0).when(
        assigned & ~number & ~prose, 1.0)


def label_by_format(found: DataFrame) -> DataFrame:
    """The findings whose form leaves no doubt, with their ``label``, for want of reviewed ones."""
    return found.withColumn("label", format_label()).where("label is not null")


def train(labelled: DataFrame, sample_rows: int = 20_000, trees: int = 20,
          seed: int = 7) -> RandomForestClassificationModel | None:
    """Fits the forest on described findings with a ``label``, at most about ``sample_rows`` of each class.

    None if there are not both secrets and false alarms to learn from.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    sample = labelled.sampleBy("label", {k: min(1.0, sample_rows / n) for k, n in counts.items()}, seed)
    weigh = F.when(F.col("label") == 1, 1.0 / counts[1.0]).otherwise(1.0 / counts[0.0]) * sum(counts.values())
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample.withColumn("weight", weigh))
    return RandomForestClassifier(numTrees=trees, maxDepth=5, seed=seed, weightCol="weight").fit(rows)


def scan(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Judges every finding in every whole text.

    ``labelled`` holds reviewed findings (value, before, label 1 or 0); without
    it, the findings of ``docs`` whose form leaves no doubt teach the forest,
    which then judges the others.
    Returns a row per document and place: the key, text_hash, ``start``,
    ``value``, the ``probability`` there and ``is_secret``, which holds at all
    places of a value in a document if one of them confirms it.  If there are not
    both secrets and false alarms to learn from, only findings whose form
    shows a secret are confirmed.  Null and empty texts have no findings, and
    repeated rows have the same ones.
    """
    shared_dir(docs.sparkSession)
    found = describe(findings(docs, key, text)).checkpoint()  # the texts are searched once, not for each tree level
    model = train(label_by_format(found) if labelled is None else describe(labelled))
    if model is None:
        judged = found.withColumn("probability", F.coalesce(format_label(), F.lit(0.0)))
    else:
        likely = vector_to_array("probability")[1]
        judged = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)).withColumn(
            "probability", F.coalesce(format_label(), likely) if labelled is None else likely)
    likeliest = F.max("probability").over(Window.partitionBy("key", "text_hash", "value"))
    return judged.select(F.col("key").alias(key), "text_hash", "start", "value", "probability",
                         (likeliest >= threshold).alias("is_secret"))


def redact(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with each of an array of values masked, longer ones first, as they may hold shorter ones."""

    def masked(t: Column, value: Column) -> Column:
        literal = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), literal, F.lit(r"(?![\p{L}\p{N}])"))
        return F.when(F.length(value) >= WHOLE_WORD, F.replace(t, value, F.lit(mask))).otherwise(
            F.regexp_replace(t, alone, F.lit(mask)))

    return F.aggregate(F.array_sort(secrets, lambda a, b: F.length(b) - F.length(a)), text, masked)
