"""Quality classifier by co-training.

Two classifiers look at a page from different sides: one at its words, one at its metadata and
layout (source, language, length, share of capitals, of signs and of repeated words).  They
start from the labelled pages.  In every round each labels all the other pages that it is sure
of, and the other learns from those too.  How sure is sure enough is measured on held-out
labelled pages.  At last the two scores are calibrated together on the held-out pages, and score
every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.corpus import read_documents, text_or_empty
from canvass.plans.workspace import new_output_dir, written
from canvass.sources.tables import read_table

#: Labels that the classifiers learn from at most.  The number of other documents has no bound.
LABELLED = 12_000

ROUNDS = 2

#: Share of right answers, on held-out pages, from which on an answer may teach the other view.
SURE = 0.99

#: Places that words are hashed to, so every word counts, however rare.
TERMS = 1 << 17

#: Documents that one task learns from.  Each task returns a weight for every place in every step.
TASK_ROWS = 64_000

META = ("m_source", "m_lang", "m_length", "m_word_length", "m_capitals", "m_signs", "m_repeats", "m_lines")


def views(docs: DataFrame) -> DataFrame:
    """Add both views: ``terms``, the distinct words with their stems, and the metadata columns.

    Null text counts as empty, null source and language as values of their own.
    """
    text = text_or_empty()
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")
    seen = docs.withColumn("_words", words).withColumn("_distinct", F.array_distinct("_words"))
    stems = F.flatten(F.transform("_distinct", lambda w: F.array(F.concat(F.lit("^"), F.left(w, F.lit(4))), F.concat(F.lit("^"), F.left(w, F.lit(5))))))
    length = F.greatest(F.length(text), F.lit(1))

    def part(pattern: str) -> Column:
        return (length - F.length(F.regexp_replace(text, pattern, ""))) / length

    number = F.greatest(F.size("_words"), F.lit(1))
    meta = {
        "m_source": F.pmod(F.xxhash64("source"), F.lit(1024)),
        "m_lang": F.pmod(F.xxhash64("lang"), F.lit(64)),
        "m_length": F.log(length),
        "m_word_length": length / number,
        "m_capitals": part(r"\p{Lu}+"),
        "m_signs": part(r"[^\p{L}\p{N}\s]+"),
        "m_repeats": 1 - F.size("_distinct") / number,
        "m_lines": F.regexp_count(text, F.lit("\n")) / length,
    }
    rest = [F.col(f"`{c}`") for c in docs.columns]
    return seen.select(*rest, F.concat("_distinct", F.array_distinct(stems)).alias("terms"), *[c.cast("double").alias(n) for n, c in meta.items()])


@dataclass
class QualityModel:
    """Fitted stages from both views to one calibrated probability that a document is bad."""

    words: Transformer
    meta: Transformer
    both: Transformer

    def judge(self, seen: DataFrame, name: str = "bad") -> DataFrame:
        """Add ``name``, the probability from 0 to 1, to rows that have their features; nothing is shuffled."""
        return self.both.transform(_with_scores(seen, self.words, self.meta)).withColumn(name, vector_to_array("probability")[1])


def _with_scores(seen: DataFrame, *models: Transformer) -> DataFrame:
    """Add each view's score and, for calibration, the vector of both."""
    for model, name in zip(models, ("by_words", "by_meta"), strict=True):
        scored = model.transform(seen)
        seen = scored.withColumn(name, vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")
    logit = [F.log((F.col(c) + 1e-4) / (1 - F.col(c) + 1e-4)).alias(f"{c}_logit") for c in ("by_words", "by_meta")]
    return VectorAssembler(inputCols=["by_words", "by_meta", "by_words_logit", "by_meta_logit"], outputCol="scores").transform(seen.select("*", *logit))


def _sure(scored: DataFrame, score: str, precision: float) -> Column:
    """The label, 0 or 1, where the view is sure of it, else null; from its answers to held-out pages."""
    level = F.floor(F.col(score) * 100).cast("int")
    rows = scored.groupBy(level.alias("level")).agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("all")).collect()  # at most 101
    answer = F.lit(None).cast("double")
    for label, ordered in ((1.0, sorted(rows, key=lambda r: -r["level"])), (0.0, sorted(rows, key=lambda r: r["level"]))):
        right = total = 0
        limit = None
        for row in ordered:
            right, total = right + (row["bad"] if label else row["all"] - row["bad"]), total + row["all"]
            if right < precision * total:
                break
            limit = row["level"]
        if limit is not None:
            answer = F.when(level >= limit if label else level <= limit, label).otherwise(answer)
    return answer


def _losses(answers: DataFrame) -> tuple[float, float]:
    """Mean logarithmic loss of each view's answers to labelled pages."""
    right = [F.when(F.col("label") == 1, F.col(c)).otherwise(1 - F.col(c)) for c in ("by_words", "by_meta")]
    return tuple(answers.agg(*[F.avg(-F.log(F.greatest(r, F.lit(1e-6)))) for r in right]).first())


def _fitted(learner: Estimator, pages: DataFrame) -> Transformer:
    """Fit, then have Java collect the garbage of Spark's driver.

    Every step of a fit leaves vectors with a number for each of ``TERMS``.  Java frees such large arrays late and enlarges
    its heap instead, so that without this each fit adds to the memory that the former ones took.
    """
    model = learner.fit(pages)
    pages.sparkSession.sparkContext._jvm.System.gc()
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, folder: str, labelled: int = LABELLED, rounds: int = ROUNDS, key: str = "doc_id", keep: Sequence[str] = ()) -> QualityModel | None:
    """Learn to tell bad documents (low quality or toxic) from good ones.

    ``labels`` has key, quality and toxic, 0 or 1; a null counts as quality 1 and toxic 0.  At
    most about ``labelled`` labels are used, chosen by hash; a fifth of them is held out for
    thresholds and calibration.  All other documents are scored in every round, and all sure
    answers are learned from.  A view that has learned from the other is kept only if its answers to the held-out pages got
    better; so a view that can't see what makes a page bad does no harm.  None if there are no
    examples of both sorts.  ``folder`` is new and takes the features of all documents, in ``features``, with the columns in ``keep``.
    """
    bad = ((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).cast("double")
    known = labels.select(F.col(key).alias("_key"), bad.alias("label")).dropDuplicates(["_key"])
    pick = F.pmod(F.xxhash64("_key", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    fold = F.pmod(F.xxhash64("_key", F.lit("held")), F.lit(5)).alias("fold")
    chosen = written(known.filter(pick < labelled / max(known.count(), 1)).select("_key", "label", fold), f"{folder}/labels")
    features = PipelineModel([HashingTF(inputCol="terms", outputCol="words_seen", numFeatures=TERMS, binary=True), VectorAssembler(inputCols=list(META), outputCol="meta_seen")])
    seen = features.transform(views(docs.select(key, "text", "lang", "source", *keep))).join(F.broadcast(chosen), F.col(key) == F.col("_key"), "left")
    seen = written(seen.select(key, "label", "fold", "words_seen", "meta_seen", *keep), f"{folder}/features")
    examples = written(seen.filter("label is not null").drop(*keep).coalesce(4), f"{folder}/examples")
    if examples.groupBy("label").agg(F.countDistinct(F.col("fold") == 0).alias("n")).filter("n = 2").count() < 2:
        return None
    learn, held, open_pages = examples.filter("fold > 0"), examples.filter("fold = 0"), seen.filter("label is null")
    tasks = max(4, open_pages.count() // TASK_ROWS)
    # Not standardised: scaling would give a word more weight the rarer it is, and the rarest only name single pages.
    by_words = LogisticRegression(featuresCol="words_seen", labelCol="label", regParam=0.001, standardization=False, maxIter=30)
    by_meta = RandomForestClassifier(featuresCol="meta_seen", labelCol="label", numTrees=30, maxDepth=7, seed=7)
    words, meta = _fitted(by_words, learn), _fitted(by_meta, learn)
    for number in range(rounds):
        answers = written(_with_scores(held, words, meta).select("label", "by_words", "by_meta"), f"{folder}/answers-{number}")
        sure = {name: _sure(answers, name, SURE) for name in ("by_words", "by_meta")}
        guesses = _with_scores(open_pages, words, meta)
        for_words = guesses.withColumn("label", sure["by_meta"]).filter("label is not null").select("label", "words_seen")
        for_meta = written(guesses.withColumn("label", sure["by_words"]).filter("label is not null").select("label", "meta_seen"), f"{folder}/taught-{number}")
        taught = (
            _fitted(by_words, learn.select("label", "words_seen").unionByName(for_words).coalesce(tasks)),
            _fitted(by_meta, learn.select("label", "meta_seen").unionByName(for_meta).coalesce(tasks)),
        )
        before, after = _losses(answers), _losses(_with_scores(held, *taught))
        if after[0] >= before[0] and after[1] >= before[1]:
            break
        words, meta = (new if b < a else old for old, new, a, b in zip((words, meta), taught, before, after, strict=True))
    # Stored first: every step of the fit sends out its plan, which would hold both models.
    scores = written(_with_scores(held, words, meta).select("label", "scores"), f"{folder}/scores")
    both = _fitted(LogisticRegression(featuresCol="scores", labelCol="label", regParam=0.001), scores)
    return QualityModel(words, meta, both)


def score_quality(docs: DataFrame, labels: DataFrame, folder: str, name: str = "bad") -> DataFrame:
    """Add ``name``, the calibrated probability that a document is of low quality or toxic, to all of ``docs``.

    Without labels of both sorts nothing can be told: the column is null.  Each text is taken apart once; rows wait beside
    their features until they are scored.
    """
    pages = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("_row"))
    model = fit_quality(pages, labels, folder, keep=["_row"])
    if model is None:
        return docs.withColumn(name, F.lit(None).cast("double"))
    return model.judge(docs.sparkSession.read.parquet(f"{folder}/features"), name).select("_row.*", name)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of being bad, and whether it is kept, for every document."""
    docs, folder = read_documents(spark, base_dir), new_output_dir(spark, "document_quality")
    model = fit_quality(docs, read_table(spark, base_dir, "labels"), folder)
    if model is None:
        scored = docs.withColumn("bad", F.lit(None).cast("double"))
    else:
        scored = model.judge(spark.read.parquet(f"{folder}/features"))
    return scored.select("doc_id", "bad", (F.coalesce("bad", F.lit(0.0)) < 0.5).alias("kept"))
