"""Technician notes: field extraction, sentiment, summaries, embeddings, similarity
and complexity classification.

Everything per note is a column expression (regular expressions and
higher-order array functions), so it runs inside whole-stage code generation.
Similarity search is exact: it multiplies the token vectors of a day's notes
with those of all notes, part by part. It works on distinct vectors, so copied notes
are searched once, and only each part's best matches leave it.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF, HashingTF, Normalizer, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilwise.functions.columns import date_lit, same_label
from coilwise.llm.storage import stored
from coilwise.plans.service import DEFAULT_DAY
from coilwise.plans.staging import current_service_calls
from coilwise.session import checkpoint_dir

# Default vocabularies for note field extraction.
ISSUE_TERMS = (
    "compressor", "refrigerant leak", "condensate", "capacitor", "thermostat", "heat exchanger",
    "filter", "frozen", "blower", "igniter", "short cycling", "airflow", "breaker", "pilot", "duct",
)
PART_TERMS = (
    "capacitor", "contactor", "filter", "igniter", "fan motor", "thermostat", "flame sensor",
    "txv valve", "drain pan", "blower wheel", "fuse", "coil",
)
SAFETY_TERMS = ("gas", "wiring", "co reading", "shutoff")

# Default sentiment lexicon.
POSITIVE_WORDS = ("pleased", "thankful", "happy", "great", "friendly", "clean")
NEGATIVE_WORDS = ("upset", "frustrated", "overpriced", "unhappy", "angry", "late")

TOKEN_PATTERN = r"\p{L}+"
TERM_SHARES = 16
#: Products of note vectors that a task holds at a time.
PRODUCTS = 1 << 22
#: A word is common if one in so many of the day's notes has it.
COMMON_WORD = 8
COMPLEXITY_LABELS = ("Simple", "Moderate", "Complex", "Requires Specialist")


def note_rows(calls: DataFrame) -> DataFrame:
    """Non-empty notes of completed current calls."""
    cur = current_service_calls(calls)
    return (cur.filter(same_label("status", "Completed") & F.col("service_notes").isNotNull()
                       & (F.trim("service_notes") != ""))
            .select("service_call_id", "service_date", "job_complexity", "equipment_id",
                    F.col("service_notes").alias("note"), "duration_hours", "total_cost",
                    "estimated_hours", "priority_score"))


def _squash(c: Column) -> Column:
    """Lower case with every run of white space read as one space."""
    return F.regexp_replace(F.lower(c), r"\s+", " ")


def tokens_of(c: Column) -> Column:
    """Maximal runs of letters, lower-cased."""
    return F.regexp_extract_all(F.lower(c), F.lit(f"({TOKEN_PATTERN})"), 1)


def _terms(terms: Sequence[str]) -> Column:
    return F.array(*[F.lit(" ".join(t.lower().split())) for t in terms])


def extract_note_fields(notes: DataFrame, issue_terms: Sequence[str] = ISSUE_TERMS,
                        part_terms: Sequence[str] = PART_TERMS,
                        safety_terms: Sequence[str] = SAFETY_TERMS,
                        kept: Sequence[str] = ()) -> DataFrame:
    """Main issue (earliest term, longer wins a tie), parts mentioned, safety flag.

    ``kept`` names columns of the notes that stay.
    """
    # As a lambda's variable the squashed text is made once, not once for each term.
    squashed = lambda found: F.transform(F.array(_squash(F.col("note"))), found)[0]
    # An expression's alternatives are tried in order at each place, so the longest one wins there.
    longest_first = sorted((" ".join(t.lower().split()) for t in issue_terms), key=len, reverse=True)
    issue = F.regexp_extract(_squash(F.col("note")), "|".join(map(re.escape, longest_first)), 0)
    parts = squashed(lambda text: F.array_distinct(F.filter(
        _terms(part_terms), lambda t: F.position(t, text) > 0)))
    safety = squashed(lambda text: F.exists(_terms(safety_terms), lambda t: F.position(t, text) > 0))
    return notes.select("service_call_id", *kept, F.nullif(issue, F.lit("")).alias("primary_issue"),
                        parts.alias("parts_mentioned"), safety.alias("safety_concern"))


def note_sentiment(notes: DataFrame, positive_words: Sequence[str] = POSITIVE_WORDS,
                   negative_words: Sequence[str] = NEGATIVE_WORDS) -> DataFrame:
    """Lexicon hits and (positive − negative) ÷ (positive + negative) per note."""
    toks = tokens_of(F.col("note"))
    pos = F.array(*[F.lit(w.lower()) for w in positive_words])
    neg = F.array(*[F.lit(w.lower()) for w in negative_words])
    scored = notes.select(
        "service_call_id",
        F.size(F.filter(toks, lambda t: F.array_contains(pos, t))).cast("long").alias("positive_hits"),
        F.size(F.filter(toks, lambda t: F.array_contains(neg, t))).cast("long").alias("negative_hits"))
    total = F.col("positive_hits") + F.col("negative_hits")
    return scored.withColumn("sentiment_score", F.when(
        total > 0, (F.col("positive_hits") - F.col("negative_hits")) / total))


def term_weights(notes: DataFrame) -> DataFrame:
    """Inverse document frequency of every term: ln((notes + 1) / (notes with it + 1)) + 1."""
    total = notes.agg(F.count(F.lit(1)).alias("_docs"))
    dfs = (notes.select(F.explode(F.array_distinct(tokens_of(F.col("note")))).alias("t"))
           .groupBy("t").agg(F.count(F.lit(1)).alias("df")))
    return dfs.crossJoin(F.broadcast(total)).select(
        "t", (F.log((F.col("_docs") + 1) / (F.col("df") + 1)) + 1).alias("idf"))


def summarize_notes(notes: DataFrame, n: int = 2) -> DataFrame:
    """The n most informative sentences of each note, in their original order.

    A sentence's weight is the mean inverse document frequency of its tokens over
    all notes; a sentence without tokens weighs nothing, and ties go to the earlier
    one. Only terms travel to the join with their weights, not sentences, and each
    weight is there once per ``TERM_SHARES``, so a term that every note uses is
    spread over as many tasks. Every term has a weight; the outer join only sees to it
    that the terms, of which there are many times the notes, are never broadcast.
    """
    sentences = F.filter(F.split(F.trim("note"), r"(?<=[.!?])\s+"),
                         lambda s: F.length(F.trim(s)) > 0)
    terms = (notes.select("service_call_id", F.posexplode(sentences).alias("pos", "sentence"))
             .select("service_call_id", "pos", F.explode(tokens_of(F.col("sentence"))).alias("t"),
                     F.pmod(F.xxhash64("service_call_id"), F.lit(TERM_SHARES)).alias("share")))
    weights = term_weights(notes).withColumn("share", F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(TERM_SHARES - 1).cast("long"))))
    # Rounding keeps ties equal whatever order the terms are summed in.
    scored = (terms.join(weights, ["t", "share"], "left").groupBy("service_call_id", "pos")
              .agg(F.round(F.avg("idf"), 9).alias("weight"))
              .groupBy("service_call_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("pos", "weight"))).alias("weights")))
    ranked = F.sort_array(F.transform("sentences", lambda s, i: F.struct(
        (-F.coalesce(F.col("weights")[i], F.lit(0.0))).alias("neg"), i.alias("pos"))))
    best = F.sort_array(F.transform(F.slice(ranked, 1, n), lambda r: r["pos"]))
    return (notes.select("service_call_id", sentences.alias("sentences"))
            .join(scored, "service_call_id", "left")
            .select("service_call_id", F.array_join(
                F.transform(best, lambda i: F.col("sentences")[i]), " ").alias("summary")))


def embed_notes(notes: DataFrame, dims: int = 768, issue_terms: Sequence[str] = ISSUE_TERMS) -> DataFrame:
    """Unit-length TF-IDF vectors of width ``dims`` for every note and every extracted issue.

    The notes are read and their words counted once; the counts are stored, as weighing
    the words and making the vectors both start from them. A vector takes many times the
    room of its note, so the notes are dealt out evenly before their vectors are made.
    """
    spark = notes.sparkSession
    tok = RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False,
                         toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dims)
    counts = lambda texts: tf.transform(tok.transform(texts)).drop("text", "_tokens")
    fields = extract_note_fields(notes, issue_terms, kept=["note"])
    docs = stored(counts(fields.select(F.col("service_call_id").cast("string").alias("entity_key"),
                                       "primary_issue", F.col("note").alias("text"))))
    issues = docs.select(F.col("primary_issue").alias("entity_key")).dropna().distinct()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = (docs.select(F.lit("note").alias("entity_type"), "entity_key", "_tf")
            .repartition(parts, "entity_key")
            .unionByName(counts(issues.select(F.lit("issue").alias("entity_type"), "entity_key",
                                              F.col("entity_key").alias("text")))))
    idf = IDF(inputCol="_tf", outputCol="_tfidf").fit(docs)
    norm = Normalizer(inputCol="_tfidf", outputCol="_vec", p=2.0)
    return norm.transform(idf.transform(both)).select(
        "entity_type", "entity_key", vector_to_array("_vec").alias("embedding"))


# ---------------------------------------------------------------- similarity


def _note_vectors(notes: DataFrame, day: dt.date | str) -> DataFrame:
    """Every note with tokens: whether it is of the day, its sorted tokens and their digest.

    Two notes have equal count vectors exactly if their sorted tokens are equal.
    Checkpointed because the search starts from it several times.
    """
    checkpoint_dir(notes.sparkSession)
    return (notes.select("service_call_id",
                         F.coalesce(F.col("service_date") == date_lit(day), F.lit(False))
                         .alias("asked"),
                         F.sort_array(tokens_of(F.col("note"))).alias("tokens"))
            .filter(F.size("tokens") > 0)
            .withColumn("digest", F.unhex(F.sha2(F.array_join("tokens", " "), 256)))
            .checkpoint(eager=True))


def _best_pairs(ids: np.ndarray, row: np.ndarray, word: np.ndarray, count: np.ndarray, asked: int,
                threshold: float, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of the first ``asked`` vectors the ``most`` best others above the threshold.

    Lower ids come first on a tie. ``count`` says how often a vector (``row``, ascending) has
    a word. Words of many asked vectors are multiplied as a dense matrix, rarer ones along
    the list of asked vectors that have them, for as many vectors at a time as give
    ``PRODUCTS`` at most.
    """
    norm = np.sqrt(np.bincount(row, count * count, len(ids)))
    kind = np.float32 if norm.max() ** 2 < 1 << 24 else np.float64  # whole numbers stay exact
    rows = lambda start, stop: slice(*np.searchsorted(row, (start, stop)))
    uses = np.bincount(word[rows(0, asked)], minlength=word.max() + 1)
    common = uses * COMMON_WORD > asked
    slot = np.cumsum(common) - 1

    def dense(start: int, stop: int) -> np.ndarray:
        own = rows(start, stop)
        some = common[word[own]]
        table = np.zeros((stop - start, common.sum()), kind)
        table[row[own][some] - start, slot[word[own][some]]] = count[own][some]
        return table

    day, users, first = dense(0, asked).T, np.argsort(word[rows(0, asked)]), np.cumsum(uses) - uses
    best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    step = max(1, PRODUCTS // asked)
    for start in range(asked, len(ids), step):
        stop = min(start + step, len(ids))
        dots, own = dense(start, stop) @ day, rows(start, stop)
        rare = own.start + np.flatnonzero(~common[word[own]])
        n = uses[word[rare]]
        user = users[np.arange(n.sum()) + np.repeat(first[word[rare]] - np.cumsum(n) + n, n)]
        dots += np.bincount(np.repeat(row[rare] - start, n) * asked + row[user],
                            np.repeat(count[rare], n) * count[user], dots.size).reshape(dots.shape)
        least = (threshold * (1 - 1e-5) * norm[start:stop]).astype(kind)
        match, column = np.nonzero(dots > least[:, None] * norm[:asked].astype(kind))
        similarity = dots[match, column].astype(float) / (norm[column] * norm[match + start])
        near = similarity > threshold
        column, match, similarity = map(np.concatenate, zip(
            best, (column[near], ids[match[near] + start], similarity[near])))
        order = np.lexsort((match, -similarity, column))
        column = column[order]
        kept = np.arange(len(column)) - np.searchsorted(column, column) < most
        best = column[kept], match[order[kept]], similarity[order[kept]]
    return ids[best[0]], best[1], best[2]


def _similar_vectors(vectors: DataFrame, threshold: float, most: int) -> DataFrame:
    """(asked_id, vector_id, similarity) of the day's distinct vectors and the vectors above the
    threshold, each with itself included; at least the ``most`` best of each asked vector.

    A vector's id is its lowest call id. Distinct vectors are dealt out in parts, each of
    which meets a copy of the day's vectors, so what travels grows with the notes and not
    with the pairs.
    """
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = vectors.groupBy("digest", "tokens").agg(
        F.min("service_call_id").alias("vector_id"), F.max("asked").alias("asked")).drop("digest")
    asked = distinct.filter("asked").select(
        "vector_id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    dealt = distinct.select("vector_id", "tokens", F.pmod(F.xxhash64("vector_id"), F.lit(parts)).cast("int")
                            .alias("part"))

    def search(own: pa.Table, day: pa.Table) -> pa.Table:
        names = ["asked_id", "vector_id", "similarity"]
        if not len(own) or not len(day):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        both = pa.concat_tables([day.select(["vector_id", "tokens"]), own.select(["vector_id", "tokens"])]) \
            .combine_chunks()
        words = pc.list_flatten(both["tokens"]).combine_chunks().dictionary_encode()
        row = np.repeat(np.arange(len(both)), pc.list_value_length(both["tokens"]).to_numpy())
        cells, count = np.unique(row * len(words.dictionary) + words.indices.to_numpy(), return_counts=True)
        return pa.table(list(_best_pairs(both["vector_id"].to_numpy(), *np.divmod(cells, len(words.dictionary)),
                                         count, len(day), threshold, most)), names)

    return dealt.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(
        search, "asked_id long, vector_id long, similarity double")


def similar_notes(notes: DataFrame, day: dt.date | str = DEFAULT_DAY, threshold: float = 0.8,
                  k: int = 10) -> DataFrame:
    """For each note of a day, the k most similar other notes with cosine above threshold.

    Exact. Distinct vectors are searched first; a
    vector's notes tie with each other and rank by call id, so no note can come
    from beyond the k + 1 best vectors, nor from beyond a vector's k + 1 lowest
    ids. Each asked vector thus gets one list of at most k + 1 notes, which all its
    own notes share; a note only leaves itself out.
    """
    vectors = _note_vectors(notes, day)
    pairs = _similar_vectors(vectors, threshold, k + 1)
    best_first = Window.partitionBy("asked_id").orderBy(F.col("similarity").desc(),
                                                        F.col("vector_id").asc())
    nearest = pairs.withColumn("_r", F.row_number().over(best_first)).filter(F.col("_r") <= k + 1)
    lowest = Window.partitionBy("digest").orderBy("service_call_id")
    members = (vectors.select("digest", "service_call_id")
               .withColumn("_r", F.row_number().over(lowest)).filter(F.col("_r") <= k + 1)
               .groupBy("digest").agg(F.sort_array(F.collect_list("service_call_id")).alias("ids"))
               .withColumn("vector_id", F.col("ids")[0]))
    lists = (nearest.join(members.select("vector_id", "ids"), "vector_id")
             .select("asked_id", (-F.col("similarity")).alias("neg"),
                     F.explode("ids").alias("match_call_id"))
             .groupBy("asked_id").agg(F.slice(F.sort_array(F.collect_list(
                 F.struct("neg", "match_call_id"))), 1, k + 1).alias("matches"))
             .join(members.select("digest", F.col("vector_id").alias("asked_id")), "asked_id"))
    asked = vectors.filter("asked").select(F.col("service_call_id").alias("query_call_id"), "digest")
    others = F.slice(F.filter("matches", lambda m: m["match_call_id"] != F.col("query_call_id")),
                     1, k)
    return (asked.join(lists, "digest")
            .select("query_call_id", F.posexplode(others).alias("pos", "m"))
            .select("query_call_id", "m.match_call_id", (-F.col("m.neg")).alias("similarity"),
                    (F.col("pos") + 1).cast("int").alias("rank")))


# ---------------------------------------------------------------- classification


NUMERIC_SIGNALS = ("duration_hours", "total_cost", "estimated_hours", "priority_score")


def _classifier_stages(text_features: int, reg: float):
    tok = RegexTokenizer(inputCol="note", outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=text_features)
    nums = VectorAssembler(inputCols=[f"_{c}" for c in NUMERIC_SIGNALS], outputCol="_nums",
                           handleInvalid="keep")
    scale = StandardScaler(inputCol="_nums", outputCol="_scaled", withMean=True, withStd=True)
    both = VectorAssembler(inputCols=["_tf", "_scaled"], outputCol="features")
    lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0,
                            maxIter=200, tol=1e-9)
    return [tok, tf, nums, scale, both, lr]


def classify_notes(notes: DataFrame, seed: int = 7, holdout_fifth: int = 0,
                   text_features: int = 1 << 12, reg: float = 0.01) -> tuple[DataFrame, float, float]:
    """Learn job complexity from dispatcher-labelled notes and label every note.

    Features are hashed note tokens and the call's duration, cost, booked hours
    and priority (standardized); the model is a multinomial logistic
    regression. Labelled notes are split by a seeded hash of the call id, one
    fifth held out. Returns the predictions, the held-out accuracy and the
    held-out share of the most frequent label.
    """
    prepared = notes.withColumns({f"_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                                  for c in NUMERIC_SIGNALS})
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("service_call_id")), F.lit(5))
    labelled = prepared.filter(F.col("job_complexity").isin(*COMPLEXITY_LABELS)).withColumn(
        "_fold", bucket)
    train = labelled.filter(F.col("_fold") != holdout_fifth)
    test = labelled.filter(F.col("_fold") == holdout_fifth)
    indexer = StringIndexer(inputCol="job_complexity", outputCol="label",
                            stringOrderType="alphabetAsc")
    model = Pipeline(stages=[indexer, *_classifier_stages(text_features, reg)]).fit(train)
    labels = model.stages[0].labels
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]),
                            F.col("prediction").cast("int") + 1)
    predict = model.stages[1:]
    scored = prepared
    for stage in predict:
        scored = stage.transform(scored)
    out = scored.select("service_call_id", label_of.alias("predicted_complexity"),
                        F.array_max(vector_to_array("probability")).alias("confidence"))
    held = test
    for stage in predict:
        held = stage.transform(held)
    held = held.withColumn("_pred", label_of)
    stats = held.agg(F.avg((F.col("_pred") == F.col("job_complexity")).cast("double")).alias("acc"),
                     F.count(F.lit(1)).alias("n")).first()
    top = (test.groupBy("job_complexity").count().agg(F.max("count").alias("m")).first()["m"] or 0)
    base = top / stats["n"] if stats["n"] else math.nan
    return out, float(stats["acc"] or 0.0), float(base)


NOTE_SENTIMENT_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service_call_id
             ORDER BY updated_at DESC) AS _p FROM service_calls) WHERE _p = 1),
n AS (SELECT service_call_id, regexp_extract_all(lower(service_notes), '\\pL+') AS toks FROM c
      WHERE lower(trim(status)) = 'completed' AND service_notes IS NOT NULL
        AND trim(service_notes) <> ''),
h AS (SELECT service_call_id,
        len(list_filter(toks, lambda x: x IN ('pleased', 'thankful', 'happy', 'great', 'friendly',
                                         'clean'))) AS positive_hits,
        len(list_filter(toks, lambda x: x IN ('upset', 'frustrated', 'overpriced', 'unhappy', 'angry',
                                         'late'))) AS negative_hits
      FROM n)
SELECT service_call_id, positive_hits, negative_hits,
       CASE WHEN positive_hits + negative_hits > 0
            THEN (positive_hits - negative_hits)::DOUBLE / (positive_hits + negative_hits) END
           AS sentiment_score
FROM h
"""

_NOTES_SQL = """(SELECT service_call_id, service_date, service_notes AS note FROM (
    SELECT *, row_number() OVER (PARTITION BY service_call_id ORDER BY updated_at DESC) AS _p
    FROM service_calls) WHERE _p = 1 AND lower(trim(status)) = 'completed'
    AND service_notes IS NOT NULL AND trim(service_notes) <> '')"""


def _sql_list(terms) -> str:
    return "[" + ", ".join(f"'{t}'" for t in terms) + "]"


SIMILAR_NOTES_SQL = f"""
WITH n AS {_NOTES_SQL},
t AS (SELECT service_call_id, unnest(regexp_extract_all(lower(note), '\\pL+')) AS tok FROM n),
c AS (SELECT service_call_id, tok, count(*) AS cnt FROM t GROUP BY 1, 2),
norms AS (SELECT service_call_id, sqrt(sum(cnt * cnt)) AS norm FROM c GROUP BY 1),
q AS (SELECT c.* FROM c JOIN n ON n.service_call_id = c.service_call_id
      WHERE n.service_date = DATE '2024-12-20'),
d AS (SELECT q.service_call_id AS query_call_id, c.service_call_id AS match_call_id,
             sum(q.cnt * c.cnt) AS dot
      FROM q JOIN c ON c.tok = q.tok AND c.service_call_id <> q.service_call_id GROUP BY 1, 2),
s AS (SELECT query_call_id, match_call_id, dot / (a.norm * b.norm) AS similarity
      FROM d JOIN norms a ON a.service_call_id = d.query_call_id
      JOIN norms b ON b.service_call_id = d.match_call_id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_call_id
                                   ORDER BY similarity DESC, match_call_id) AS rank
      FROM s WHERE similarity > 0.8)
SELECT query_call_id, match_call_id, similarity, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""

EXTRACT_NOTE_FIELDS_SQL = f"""
WITH n AS (SELECT service_call_id, regexp_replace(lower(note), '\\s+', ' ', 'g') AS txt
           FROM {_NOTES_SQL}),
i AS (SELECT service_call_id, arg_min(term, (strpos(txt, term), -length(term))) AS primary_issue
      FROM (SELECT service_call_id, txt, unnest({_sql_list(ISSUE_TERMS)}) AS term FROM n)
      WHERE strpos(txt, term) > 0 GROUP BY service_call_id)
SELECT n.service_call_id, i.primary_issue,
       list_filter({_sql_list(PART_TERMS)}, lambda x: strpos(n.txt, x) > 0) AS parts_mentioned,
       len(list_filter({_sql_list(SAFETY_TERMS)}, lambda x: strpos(n.txt, x) > 0)) > 0
           AS safety_concern
FROM n LEFT JOIN i ON i.service_call_id = n.service_call_id
"""
