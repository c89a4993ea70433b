"""Toxicity by a chain of linear classifiers over telling words of a text.

Categories are predicted one after another, and each model also sees the
probabilities of the categories before it. A model that learned from its own
training rows would overstate those, so they are predicted out of fold: each
part of the labelled rows gets them from models fitted on the other parts.
Models use an L1 penalty, which leaves weight only on telling words; long
documents are therefore judged by those and not by their length. The penalty
and labels that no word explains keep probabilities low, so a document counts
as toxic from a cut that is also chosen out of fold (see ``PRECISION``).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.calibration import lowest_cut
from wayfare.llm.inputs import read_text_table, stored

#: Labelled documents that the models learn from, at most.
MAX_LABELLED = 20_000
FOLDS = 2
#: Share of the documents called toxic that must be labelled so, where the models didn't learn from them.
PRECISION = 0.98
#: Words that the models may use: those whose presence says most about a category.
TELLING_WORDS = 400


def with_terms(documents: DataFrame) -> DataFrame:
    """``documents`` with ``terms``, the words of each text; a null text has none."""
    return documents.withColumn("terms", F.split(F.lower(F.coalesce("text", F.lit(""))), r"\P{L}+"))


def telling_words(labelled: DataFrame, categories: list[str], size: int = TELLING_WORDS) -> list[str]:
    """The words with the largest chi-square statistic for any of the categories."""
    rates = labelled.agg(*(F.avg(c).alias(c) for c in categories)).first()
    found = labelled.select(F.explode(F.array_distinct("terms")).alias("term"), *categories).filter("term != ''")
    counts = found.groupBy("term").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories)).filter("n >= 3")
    scores = [(F.col(c) - F.col("n") * rates[c]) ** 2 / (F.col("n") * max(rates[c] * (1 - rates[c]), 1e-9)) for c in categories]
    best = counts.orderBy(F.desc(F.greatest(*scores, F.lit(0.0))), "term").limit(size)
    return [r.term for r in best.select("term").collect()]


class ToxicityChain:
    """Models for ``categories``, in order; ``labelled`` has ``terms`` and a 0/1 column for each.

    ``cut`` is the lowest probability of the last category from which on
    ``precision`` of the labelled documents have it, and never above one half.
    """

    def __init__(self, labelled: DataFrame, categories: list[str], folds: int = FOLDS, precision: float = PRECISION):
        self.categories, self.models = categories, []
        words = telling_words(labelled, categories) or ["-"]
        self.words = CountVectorizerModel.from_vocabulary(words, inputCol="terms", outputCol="words", binary=True)
        labelled = stored(self.words.transform(labelled).drop("terms"), "labelled")
        part = F.pmod(F.xxhash64("doc_id"), F.lit(folds))
        for category in categories:
            known = labelled.filter(F.col(category).isNotNull())
            self.models.append(self._fit(known, category))
            # With very few labels a fold may hold all of them.
            learned = [known if (rest := known.filter(part != i)).isEmpty() else rest for i in range(folds)]
            apart = [self._chance(self._fit(rows, category), labelled.filter(part == i), category) for i, rows in enumerate(learned)]
            labelled = apart[0]
            for rows in apart[1:]:
                labelled = labelled.unionByName(rows)
            labelled = stored(labelled, "labelled")
        # Two numbers for each labelled document, of which there are few.
        unseen = labelled.select(f"p_{categories[-1]}", categories[-1]).dropna().collect()
        cut = lowest_cut(map(tuple, unseen), precision)
        self.cut = 0.5 if cut is None else min(cut, 0.5)

    def _inputs(self, rows: DataFrame, category: str) -> DataFrame:
        before = [f"p_{c}" for c in self.categories[: self.categories.index(category)]]
        return VectorAssembler(inputCols=["words", *before], outputCol="features").transform(rows)

    def _fit(self, rows: DataFrame, category: str) -> LogisticRegressionModel:
        learner = LogisticRegression(labelCol=category, regParam=0.0001, elasticNetParam=1.0, standardization=False, maxIter=15)
        return learner.fit(self._inputs(rows, category).select("features", F.col(category).cast("double")))

    def _chance(self, model: LogisticRegressionModel, rows: DataFrame, category: str) -> DataFrame:
        scored = model.transform(self._inputs(rows, category))
        return scored.withColumn(f"p_{category}", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``terms``) and ``p_<category>`` for each category."""
        rows = self.words.transform(rows).drop("terms")
        for category, model in zip(self.categories, self.models, strict=True):
            rows = self._chance(model, rows, category)
        return rows


def toxicity(documents: DataFrame, labels: DataFrame, categories: dict[str, Column] | None = None, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """For each row of ``documents`` (doc_id, text; other columns are ignored):
    doc_id, a probability ``p_<category>`` for each category, and toxic,
    whether that of the last category reaches the cut of ``ToxicityChain``.

    ``categories`` has the 0/1 labels by name, as columns of ``labels``; by
    default low quality, then toxicity. At most ``max_labelled`` labelled
    documents are learned from, chosen by a hash of doc_id. Documents with a
    null label, id or text are not learned from. A null or empty text gets the
    probabilities of a text without words. Repeated rows each get a row. Where
    no labelled document has a category, its probability is 0 for all.
    """
    categories = categories or {"low_quality": F.lit(1) - F.col("quality"), "toxic": F.col("toxic")}
    order = F.xxhash64("doc_id")
    known = labels.select("doc_id", *(c.alias(k) for k, c in categories.items())).filter("doc_id is not null").dropna().dropDuplicates(["doc_id"])
    texts = documents.select("doc_id", "text")
    # Thinned by hash before the exact choice, so that only about max_labelled texts are sorted.
    share = min(1.0, 1.2 * max_labelled / max(1, known.count()))
    chosen = known.filter(F.pmod(order, F.lit(1_000_000)) < int(1_000_000 * share)).orderBy(order).limit(max_labelled)
    # At most max_labelled ids, so they can be sent to every task.
    labelled = stored(with_terms(texts.filter("text is not null").join(F.broadcast(chosen), "doc_id")).drop("text"), "labelled")
    if labelled.filter(F.greatest(*categories) == 1).limit(1).count() == 0:
        return texts.select("doc_id", *(F.lit(0.0).alias(f"p_{c}") for c in categories), F.lit(False).alias("toxic"))
    chain = ToxicityChain(labelled, list(categories))
    scored = chain.predict(with_terms(texts).drop("text"))
    return scored.select("doc_id", *(f"p_{c}" for c in categories), (F.col(f"p_{list(categories)[-1]}") >= chain.cut).alias("toxic"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of ``data_dir``, learned from its labels."""
    return toxicity(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "labels"))
