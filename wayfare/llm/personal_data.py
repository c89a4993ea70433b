r"""Finds personal data: e-mail and IP addresses, card and phone numbers.

Two kinds of spans are reported:

* Base spans follow exact formats (see ``BASE``): IP parts up to 255, card
  numbers that pass the Luhn check, phone numbers of 10 to 15 digits after a +.
* Other notations, such as "name (at) host (dot) org" or phone numbers without
  a +, come from patterns that propose too much (see ``LOOSE``). Gradient
  boosted trees score each proposal by its format and the words before it.
  The threshold is calibrated on labelled examples that the trees didn't see:
  it is the lowest at which ``PRECISION`` of what is reported is right.

Everything runs as DataFrame operations on the JVM. Patterns use possessive
quantifiers, so time grows in proportion to a text's length.
"""

from __future__ import annotations

import random
import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.llm.calibration import lowest_cut
from wayfare.llm.inputs import identified, read_text_table, with_own_ids
from wayfare.llm.spans import count_of_kind, listed

KINDS = ("email", "ip", "card", "phone")
BASE = {
    # A match begins where its run of characters does, or right after the match before it.
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?(?:@|[(\[]at[)\]]| at ) ?[a-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]| dot ) ?[a-z]{2,24}+){1,3}+",
    "ip": r"(?i)(?<![\w.])[0-9]{1,3}+(?: ?(?:[(\[](?:\.|dot)[)\]]| dot ) ?[0-9]{1,3}+){3}(?!\w)",
    "card": r"(?<![\w+])[0-9](?:[ ._/-]{0,3}[0-9]){13,18}+(?!\w)",
    # Any 7 to 15 digits with usual marks between them.
    "phone": r"(?<![\w+])\(?[0-9](?:[ ./()-]{0,3}[0-9]){6,14}+(?!\w)",
}
#: A text without this can't have a match of the kind, so the pattern isn't tried.
_NEEDS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][0-9 -]{12}", "phone": "\\+[0-9]"}
_LOOSE_NEEDS = {
    "email": r"(?i)[(\[ ](?:at|dot)[)\] ]", "ip": r"(?i)[0-9] ?[(\[ ](?:\.|dot)[)\] ]", "card": "[0-9][0-9 ._/-]{12}", "phone": "[0-9][0-9 ./()-]{5}",
}

CONTEXT_CHARS = 40
PRECISION = 0.95
_HELPS = r"(?i)(mail|contact|write to|reach|phone|call|tel|fax|mobile|dial|ring|whatsapp|sms)"
_HURTS = r"(?i)(order|invoice|isbn|issn|part|version|serial|ref|item|ticket|case|meet|look|arrive|stay|population|since|between|total)"
_DATE = r"^(?:(?:19|20)[0-9]{2}[-/. ]?[01]?[0-9][-/. ]?[0-3]?[0-9]|[0-3]?[0-9][-/. ][0-3]?[0-9][-/. ](?:19|20)[0-9]{2})(?![0-9])"
FEATURES = [
    "kind_of", "digits", "letters", "marks", "spaces", "chars", "brackets", "ends_known", "helps", "hurts",
    "spelled", "sentence", "date", "luhn", "leading_zero", "after_digit",
]

# Labelled examples made up for training. In a shape, # is a random digit.
_BEFORE = {
    "helps": ["please call ", "my phone number is ", "tel. ", "contact me: ", "you can reach her on ", "write to ", "e-mail ", "fax ", "mobile: "],
    "neutral": ["and then ", "it was ", "", "the value ", "they had "],
    "hurts": ["order no. ", "see invoice ", "ISBN ", "part ", "version ", "ref ", "we will meet ", "look ", "a population of ", "between "],
}
_PHONES = ["(0##) ###-####", "0## #######", "0# ## ## ## ##", "0#########", "###-###-####", "0### ### ###", "(0###) ######", "0##/#######"]
_NUMBERS = ["20##-0#-1#", "0#.1#.20##", "#.###.###", "978-#-##-######-#", "19##-20##", "# ### ###", "########", "###########", "20## 20## 20##", "1#/0#/20## 1#.##"]
_ADDRESSES = [
    "jane.doe (at) example (dot) com", "sam [at] mail [dot] example [dot] org", "kim at example dot net", "l.berg(at)example.org", "ab12 [at] host.de",
    "info(at)shop(dot)example(dot)com", "eva_m at mail dot example dot org",
]
_PROSE = [
    "him at noon. then", "us at home. we", "it at once. and", "them at work. so", "works at google. Now", "arrived at six. The", "looked at her. She",
    "stayed at home. It", "sold at auction. Later", "meeting at noon. Please", "was at school. com", "one at last. net",
]
_OBSCURED = ["10[.]0[.]0[.]#", "192(dot)168(dot)#(dot)##", "172 dot 16 dot # dot 1", "1##[.]2#[.]#[.]##"]
_MARKS = (".", "/", " . ", "_", "--")


def _luhn_digit(digits: str) -> str:
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def training_examples(seed: int = 11) -> list[tuple[str, int, str, int]]:
    """Text before a span, its kind, the span, and whether it is personal data.

    Spelled-out addresses and card numbers with a right check digit always are;
    phone numbers where the words before them don't speak against it, or speak
    for it if nothing but the digits does. Prose, dates and other numbers aren't.
    """
    rng, rows = random.Random(seed), []

    def filled(shape: str) -> str:
        return re.sub("#", lambda _: str(rng.randint(0, 9)), shape)

    for place, words in _BEFORE.items():
        for before in words:
            rows += [(before, 0, span, 1) for span in _ADDRESSES] + [(before, 0, span, 0) for span in _PROSE]
            rows += [(before, 1, filled(shape), 1) for shape in _OBSCURED]
            rows += [(before, 3, filled(shape), int(place == "helps" or (place == "neutral" and shape[0] == "("))) for shape in _PHONES]
            rows += [(before, 3, filled(shape), 0) for shape in _NUMBERS]
            for mark in _MARKS:
                card = filled("4##############")
                right = card + _luhn_digit(card)
                wrong = card + str((int(right[-1]) + rng.randint(1, 9)) % 10)
                rows += [(before, 2, mark.join(c[i: i + 4] for i in range(0, 16, 4)), int(c is right)) for c in (right, wrong)]
    return rows


def _count(column: str, characters: str) -> Column:
    return F.length(F.regexp_replace(column, f"[^{characters}]", "")).cast("double")


def span_features(rows: DataFrame) -> DataFrame:
    """Format and context features of the columns ``kind``, ``before`` and ``found``."""
    def flag(column: str, pattern: str) -> Column:
        return F.col(column).rlike(pattern).cast("double")

    digits = F.regexp_replace("found", "[^0-9]", "")
    values = [
        F.col("kind").cast("double"), _count("found", "0-9"), _count("found", "A-Za-z"), _count("found", "@./-"), _count("found", " "),
        F.length("found").cast("double"), _count("found", r"()\[\]"), flag("found", r"(?i)\b(com|org|net|edu|gov|info|io|de|fr|es|uk)$"),
        flag("before", _HELPS), flag("before", _HURTS), flag("found", r"(?i)[(\[ ](?:dot|\.)[)\] ]|[(\[]at[)\]]"), flag("found", r" at .*\. "),
        flag("found", _DATE), F.call_function("luhn_check", digits).cast("double"), flag("found", r"^\(?0"), flag("before", "[0-9][ ./-]*$"),
    ]
    named = rows.withColumns({name: F.coalesce(v, F.lit(0.0)) for name, v in zip(FEATURES, values, strict=True)})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(named).drop(*FEATURES)


class SpanScorer:
    """Boosted trees over proposed spans, with a calibrated threshold."""

    def __init__(self, spark: SparkSession, examples: list[tuple[str, int, str, int]] | None = None, precision: float = PRECISION):
        rows = examples or training_examples()
        table = span_features(spark.createDataFrame(rows, "before string, kind int, found string, label int").coalesce(1))
        part = F.pmod(F.xxhash64("before", "found"), F.lit(3))
        trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7)
        unseen = self._chances(trees.fit(table.filter(part != 0)).transform(table.filter(part == 0)))
        # As many rows as a third of the examples, whatever the documents' size.
        cut = lowest_cut(map(tuple, unseen.select("chance", "label").collect()), precision)
        self.threshold = 1.0 if cut is None else cut
        self.model = trees.fit(table)

    @staticmethod
    def _chances(scored: DataFrame) -> DataFrame:
        return scored.withColumn("chance", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")

    def score(self, rows: DataFrame) -> DataFrame:
        return self._chances(self.model.transform(span_features(rows)))


def _found(kind: str, base: bool) -> Column:
    """Each match with the text since the match before it, as an array of structs."""
    pattern, needed = (BASE, _NEEDS) if base else (LOOSE, _LOOSE_NEEDS)
    whole = rf"(?s)\G(.*?)({pattern[kind]})"
    pieces = F.arrays_zip(
        F.regexp_extract_all("text", F.lit(whole), F.lit(1)).alias("gap"), F.regexp_extract_all("text", F.lit(whole), F.lit(2)).alias("found")
    )
    shaped = F.transform(
        pieces,
        lambda p: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), F.lit(base).alias("base"), F.length(p.gap).alias("gap"),
            F.right(p.gap, F.lit(CONTEXT_CHARS)).alias("before"), p.found.alias("found"),
        ),
    )
    return F.when(F.col("text").rlike(needed[kind]), shaped)


def _valid() -> Column:
    digits = F.regexp_replace("found", "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    rules = {
        "email": F.lit(True),
        "ip": F.col("found").rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
    }
    return F.element_at(F.array(*(rules[k] for k in KINDS)), F.col("kind") + 1)


def personal_spans(texts: DataFrame, scorer: SpanScorer) -> DataFrame:
    """One row for each span (doc_id, version, kind, base, start, end), and one with a null kind for each text.

    ``texts`` comes from ``identified``. Positions count code points; the end is exclusive.
    """
    every = [*(_found(k, True) for k in BASE), *(_found(k, False) for k in LOOSE)]
    shape = "array<struct<kind:int,base:boolean,gap:int,before:string,found:string>>"
    empty, text_itself = F.array().cast(shape), F.array(F.lit(None)).cast(shape)
    rows = texts.select(
        "doc_id", "version", F.posexplode(F.concat(text_itself, *(F.coalesce(x, empty) for x in every))).alias("at", "span")
    ).select("doc_id", "version", "at", "span.*").distinct()  # Equal texts give equal rows, and gaps must be summed once.
    upto = F.sum(F.col("gap") + F.length("found")).over(Window.partitionBy("doc_id", "version", "kind", "base").orderBy("at"))
    placed = rows.withColumn("end", upto).withColumn("start", F.col("end") - F.length("found"))
    scored = scorer.score(placed).filter(
        F.col("kind").isNull() | F.when(F.col("base"), _valid()).otherwise(F.col("chance") >= scorer.threshold)
    )
    # Base spans stay as they are; of other spans, those that touch one go.
    in_text = Window.partitionBy("doc_id", "version")
    last_end = F.max(F.when(F.col("base"), F.col("end"))).over(in_text.orderBy("start", F.desc("base")).rowsBetween(Window.unboundedPreceding, 0))
    next_start = F.min(F.when(F.col("base"), F.col("start"))).over(in_text.orderBy(F.desc("start"), "base").rowsBetween(Window.unboundedPreceding, 0))
    return (
        scored.withColumns({"last_end": last_end, "next_start": next_start})
        .filter("kind is null or base or (coalesce(last_end, 0) <= start and coalesce(next_start, end) >= end)")
        .select("doc_id", "version", "kind", "base", "start", "end")
    )


def personal_data(documents: DataFrame, scorer: SpanScorer | None = None) -> DataFrame:
    """For each row of ``documents`` (doc_id, text; other columns are ignored):
    doc_id, version (a hash of the text) and spans, an array of (start, kind,
    end, base) by start, where kind is a position in ``KINDS``.

    A null or empty text has no spans. Rows with a null or repeated doc_id are
    judged by their own text, and equal rows each get a row. An empty table
    gives an empty result.
    """
    rows = identified(documents).select("doc_id", "version")
    return with_own_ids(rows.join(_spans_by_text(documents, scorer), ["doc_id", "version"]))


def _spans_by_text(documents: DataFrame, scorer: SpanScorer | None) -> DataFrame:
    """doc_id, version and spans, once for equal rows; ids as ``identified`` gives them."""
    found = personal_spans(identified(documents), scorer or SpanScorer(documents.sparkSession))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end", "base"))
    return found.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def redacted(documents: DataFrame, scorer: SpanScorer | None = None) -> DataFrame:
    """``documents`` with its columns, where each span of personal data in ``text`` is replaced by its kind, like [EMAIL]."""
    labels = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    found = with_own_ids(_spans_by_text(documents, scorer)).filter(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("spans").alias("_spans")
    )

    def part(start: Column, end: Column) -> Column:
        return F.substring(documents["text"], start + 1, end - start)

    built = F.aggregate(
        "_spans",
        F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("upto")),
        lambda a, s: F.struct(
            F.when(
                s.start >= a.upto, F.concat(a.text, part(a.upto.cast("int"), s.start.cast("int")), F.element_at(labels, s.kind + 1))
            ).otherwise(a.text).alias("text"),
            F.greatest(a.upto, s.end).alias("upto"),
        ),
        lambda a: F.concat(a.text, part(a.upto.cast("int"), F.length(documents["text"]))),
    )
    same = documents["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(documents["text"]) == F.col("_version"))
    return documents.join(found, same, "left").select(
        *(F.when(F.col("_spans").isNull(), documents[c]).otherwise(built).alias(c) if c == "text" else documents[c] for c in documents.columns)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of ``data_dir``."""
    found = personal_data(read_text_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s.base)
    counts = [count_of_kind(base, i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base, KINDS), 256).alias("base_sha256"), listed(F.col("spans"), KINDS).alias("spans"))
