"""Toxicity scores from a weighted grammar of clauses."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from offerlab.llm.store import corpus_table, stored

#: labelled documents of each class that are read to learn the insults
MAX_LABELLED = 5000
STEM_CHARS, MIN_DOCS, MIN_LOG_ODDS, MIN_WEIGHT = 4, 3, 3.0, 1.0
TOKEN = re.compile(r"\w+|[.!?;:\n]")
#: address words, negations, words of reported speech and threats in English, German, French and Spanish
TARGETS = set("you your yours u du dich dir dein deine ihr euch euer tu te toi ton ta vous votre tú usted ustedes vosotros "
              "he she they him her them".split())
NEGATIONS = set("not no never neither nor isn aren wasn don nicht kein keine keinen nie niemals jamais aucun nunca ningún "
                "ninguna tampoco".split())
REPORTS = set("said says say told claimed quote quoted wrote called sagte sagt schrieb nannte dit disait écrit appelé dijo "
              "dice escribió llamó".split())
THREATS = set("kill hurt destroy murder beat stab shoot töten umbringen schlagen tuer frapper matar golpear".split())
NEGATION_REACH = 3
MARKS = ({w: "target" for w in TARGETS} | {w: "not" for w in NEGATIONS} | {w: "report" for w in REPORTS}
         | {w: "threat" for w in THREATS} | {w: "end" for w in ".!?;\n"} | {":": "colon"})

#: A transducer reads one mark per word and writes one: (state, mark read) -> (next state, mark written).
#: It starts in state 0; a mark without an arc passes unchanged.
Arcs = dict[tuple[int, str], tuple[int, str]]
#: the words after a negation are denied
NEGATION: Arcs = {(n, "not"): (NEGATION_REACH, "word") for n in range(NEGATION_REACH + 1)} | {
    (n, mark): (0 if mark in ("end", "colon") else n - 1, {"insult": "denied", "threat": "word"}.get(mark, mark))
    for n in range(1, NEGATION_REACH + 1) for mark in ("word", "insult", "threat", "target", "report", "end", "colon")}
#: what follows a word of reported speech is quoted to the end of the clause, also past a colon
QUOTATION: Arcs = {(0, "report"): (1, "word"), (1, "report"): (1, "word"), (1, "insult"): (1, "quoted"),
                   (1, "threat"): (1, "word"), (1, "end"): (0, "end")}
#: insults and threats are aimed if their clause addresses somebody; an address after an insult turns it on them
ADDRESS: Arcs = {(0, "target"): (1, "word"), (1, "target"): (1, "word"), (1, "insult"): (1, "aimed"),
                 (0, "insult"): (2, "insult"), (0, "threat"): (2, "violence"), (2, "threat"): (2, "violence"),
                 (2, "target"): (1, "turned")} | {(n, mark): (0, "end") for n in range(3) for mark in ("end", "colon")}


def composed(*machines: Arcs) -> list[dict[str, tuple[int, str]]]:
    """One table that does what the machines do one after the other: arcs by mark for each state they reach together."""
    found, table = [(0,) * len(machines)], []
    for states in found:  # grows by the states that are reached
        table.append({})
        for mark in ("word", "insult", *sorted(set(MARKS.values()))):
            after, out = [], mark
            for machine, state in zip(machines, states):
                state, out = machine.get((state, out), (state, out))
                after.append(state)
            if tuple(after) not in found:
                found.append(tuple(after))
            table[-1][mark] = found.index(tuple(after)), out
    return table


CLAUSES = composed(NEGATION, QUOTATION, ADDRESS)


def stems(text: str | None) -> set[str]:
    """The words of a text, each as its first letters and, marked by a full stop, whole."""
    words = {w for w in TOKEN.findall((text or "").lower()) if len(w) >= STEM_CHARS}
    return {w[:STEM_CHARS] for w in words} | {w + "." for w in words}


def clause_features(text: str | None, insults: dict[str, float]) -> list[float]:
    """Weight of a text's clauses by what they do, and that of its strongest clause.

    The grammar marks every insult as plain, aimed at somebody, denied or quoted, and words of
    violence as threats if they are aimed. A clause ends with its sentence, line or colon and
    counts by the weights of its marks.
    """
    kinds = {"insult": 0.0, "aimed": 0.0, "denied": 0.0, "quoted": 0.0, "violence": 0.0, "threat": 0.0}
    clause: dict[str, float] = {}
    best, state = 0.0, 0
    for word in [*TOKEN.findall((text or "").lower()), "\n"]:
        mark, weight = MARKS.get(word, "word"), 0.0
        if len(word) >= STEM_CHARS and mark in ("word", "threat"):
            weight = max(insults.get(word[:STEM_CHARS], 0.0), insults.get(word + ".", 0.0))
            if weight and mark == "word":
                mark = "insult"
        state, mark = CLAUSES[state][mark]
        if mark == "word":
            continue
        if mark == "turned":
            for kind, now in (("insult", "aimed"), ("violence", "threat")):
                if kind in clause:
                    clause[now] = clause.get(now, 0.0) + clause.pop(kind)
        elif mark != "end":
            clause[mark] = clause.get(mark, 0.0) + (weight or 1.0)
        elif clause:
            for kind, x in clause.items():
                kinds[kind] += x
            best = max(best, sum(x for kind, x in clause.items() if kind in ("insult", "aimed", "threat")))
            clause = {}
    return [float(np.log1p(x)) for x in (*kinds.values(), best)]


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Weights of words and word beginnings that mark toxic documents, from rows of text and toxic (0 or 1).

    The weight is the lower end of the 95% interval of the log odds between the classes;
    ``MIN_LOG_ODDS`` keeps out words that clean documents hold nearly as often.
    """
    found = pandas_udf(lambda texts: texts.map(lambda t: sorted(stems(t)), na_action=None), "array<string>")
    classes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    t, c = F.col("t") + 0.5, F.col("n") - F.col("t") + 0.5
    odds = F.log(t / (toxic + 1)) - F.log(c / (clean + 1))
    rows = (sample.select("toxic", F.explode(found("text")).alias("stem")).groupBy("stem")
            .agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).where((F.col("t") >= MIN_DOCS) & (odds >= MIN_LOG_ODDS))
            .select("stem", (odds - 1.96 * F.sqrt(1 / t + 1 / c)).alias("weight")).where(F.col("weight") >= MIN_WEIGHT).collect())
    return {r["stem"]: r["weight"] for r in rows}


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """At most ``MAX_LABELLED`` documents of each class, drawn by the hash of their id.

    Returns text, toxic and share: how many labelled documents of its class each stands for.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    drawn = [known.where(F.col(label_col) == x).select(F.col(id_col), F.col(label_col).cast("int").alias("toxic"))
             .orderBy(F.xxhash64(id_col), id_col).limit(MAX_LABELLED) for x in (0, 1)]
    sizes = {r["toxic"]: r["count"] for r in known.groupBy(F.col(label_col).alias("toxic")).count().collect()}
    share = F.when(F.col("toxic") == 1, max(1.0, sizes.get(1, 0) / MAX_LABELLED)).otherwise(max(1.0, sizes.get(0, 0) / MAX_LABELLED))
    return (docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(drawn[0].unionByName(drawn[1])), id_col)
            .select("text", "toxic", share.alias("share")))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """Add score (0 to 1) and predicted (1 if the score is at least 0.5) to ``docs``.

    ``labels`` has id and a label 0 or 1. The grammar's insults and the weights of its
    kinds of clauses are learned from a bounded sample of labelled documents, then every
    whole text is scored. Null and empty texts count as texts without a clause. If the
    labels lack one of the classes, every score is that of the other.
    """
    sample = stored(labelled_sample(docs, labels, id_col, text_col, label_col), "labelled")
    insults = learn_insults(sample)
    grammar = pandas_udf(lambda texts: texts.map(lambda t: clause_features(t, insults), na_action=None), "array<double>")
    docs = docs.drop("score", "predicted")
    classes = sorted(r["toxic"] for r in sample.select("toxic").distinct().collect())
    if len(classes) < 2:
        score: Column = F.lit(float(sum(classes)))
        return docs.withColumn("score", score).withColumn("predicted", score.cast("int"))
    train = sample.select(array_to_vector(grammar("text")).alias("features"), F.col("toxic").cast("double").alias("label"), "share")
    model = LogisticRegression(regParam=0.001, maxIter=50, standardization=False, weightCol="share").fit(train)
    weights, bias = [float(w) for w in model.coefficients], float(model.intercept)

    @pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: 1 / (1 + np.exp(-bias - np.dot(weights, clause_features(t, insults)))), na_action=None).astype(float)

    return docs.withColumn("score", scores(F.col(text_col))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(id_col: str) -> Column:
    """Whether a document is kept from learning, to measure the scores: a fifth, by the CRC-32 of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs, labels = (corpus_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return (toxicity_scores(docs, labels.where(~held_out("doc_id")))
            .select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted"))
