"""N-gram counts and the next-word model over the ``text_lines`` corpus.

Lines are tokenized once into an array column, expanded into all 1- to
5-word runs inside the line (never across lines) and counted.  The model
keeps n-grams of two or more words seen more than twice, splits each into a
phrase and its last word, and keeps five words per phrase with
``probability = cnt / sum of kept cnt of the phrase`` (summed before the cut).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.functions.text import last_words, ngrams, word_tokens
from cumulus.operators.ranking import top_k_per_group
from cumulus.session import work_path
from cumulus.sources import writers
from cumulus.sources.tables import read_table

MAX_N = 5
MIN_COUNT = 2  # kept n-grams occur strictly more often than this
WORDS_PER_PHRASE = 5
TOP_PER_SIZE = 10
PHRASE_WORDS = 4


def tokenized_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tokenize(read_table(spark, base_dir, "text_lines"))


def tokenize(lines: DataFrame) -> DataFrame:
    """``line_id`` and ``tokens`` of stored lines or of ``read_lines``."""
    return lines.select("line_id", word_tokens(F.col("line")).alias("tokens"))


def count_ngrams(tokens: DataFrame, max_n: int = MAX_N) -> DataFrame:
    """``(ngram, n, cnt)`` over a DataFrame with a ``tokens`` array column.

    Grouping is by the n-gram text alone; its size is derived afterwards.
    Frequent n-grams ("the") are combined map-side before the shuffle.
    """
    grams = tokens.select(F.explode(ngrams(F.col("tokens"), max_n)).alias("ngram"))
    counts = grams.groupBy("ngram").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(
        "ngram", F.size(F.split("ngram", " ")).cast("int").alias("n"), "cnt"
    )


def ngram_counts_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_ngrams(tokenized_lines(spark, base_dir))


def ngram_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of every distinct 1- to 5-word sequence, written as a table and as tab-separated text."""
    out = out_dir or work_path(spark, "ngram_counts")
    counts = writers.written(ngram_counts_frame(spark, base_dir), f"{out}/table")
    write_ngram_counts(counts, f"{out}/text")
    return counts


def write_ngram_counts(counts: DataFrame, path: str) -> None:
    """Tab-separated ``ngram<TAB>count`` lines."""
    line = F.concat_ws("\t", "ngram", F.col("cnt").cast("string"))
    counts.select(line.alias("value")).write.mode("overwrite").text(path)


def top_ngrams(spark: SparkSession, base_dir: str, k: int = TOP_PER_SIZE) -> DataFrame:
    """The ``k`` most frequent n-grams of each size, ties by n-gram text."""
    counts = ngram_counts_frame(spark, base_dir)
    top = top_k_per_group(counts, ["n"], [F.desc("cnt"), "ngram"], k, rank_col="rank")
    return top.select("n", F.col("rank").cast("int").alias("rank"), "ngram", "cnt")


def next_word_model_from_counts(counts: DataFrame, order: str = "count", k: int = WORDS_PER_PHRASE) -> DataFrame:
    """``(phrase, word, cnt, probability)``, ``k`` words per phrase.

    ``order='count'`` keeps the most frequent words (ties by word);
    ``order='word'`` keeps the alphabetically first words.  Phrase totals
    are an aggregate joined back, not a window, so a phrase with very many
    continuations is summed map-side; the per-phrase cut is a window with a
    group limit, so each task forwards at most ``k`` rows per phrase.
    """
    kept = counts.where((F.col("n") >= 2) & (F.col("cnt") > MIN_COUNT)).select(
        F.regexp_extract("ngram", "^(.*) ", 1).alias("phrase"),
        F.substring_index("ngram", " ", -1).alias("word"),
        "cnt",
    )
    totals = kept.groupBy("phrase").agg(F.sum("cnt").alias("_total"))
    ordering = [F.desc("cnt"), "word"] if order == "count" else ["word"]
    top = top_k_per_group(kept, ["phrase"], ordering, k)
    return top.join(totals, "phrase").select(
        "phrase", "word", "cnt", (F.col("cnt") / F.col("_total")).alias("probability")
    )


def next_word_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five most frequent following words per phrase with their probabilities.

    Also written as the table that serves suggestions, one map per phrase.
    """
    out = out_dir or work_path(spark, "next_word_model")
    model = writers.written(next_word_model_from_counts(ngram_counts_frame(spark, base_dir), order="count"), f"{out}/rows")
    write_model(model, f"{out}/model")
    return model


def next_word_model_alphabetical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five alphabetically first following words per phrase with their probabilities."""
    return next_word_model_from_counts(ngram_counts_frame(spark, base_dir), order="word")


def model_rows(model: DataFrame) -> DataFrame:
    """One row per phrase with a word-to-probability map (at most five entries)."""
    return model.groupBy("phrase").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "probability"))).alias("words")
    )


def write_model(model: DataFrame, path: str) -> None:
    """Parquet model table, one row per phrase, range-ordered by phrase for lookups."""
    rows = model_rows(model)
    rows.repartitionByRange("phrase").sortWithinPartitions("phrase").write.mode("overwrite").parquet(path)


def predict_next(lines: DataFrame, model: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Candidate next words for the end of each line: its last words looked up in the model."""
    ends = lines.select("line_id", last_words(F.col("tokens"), phrase_words).alias("phrase")).where(
        F.col("phrase").isNotNull()
    )
    return ends.join(model.select("phrase", "word", "probability"), "phrase").select(
        "line_id", "phrase", "word", "probability"
    )


def predict_next_words(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = tokenized_lines(spark, base_dir)
    model = next_word_model_from_counts(count_ngrams(lines), order="count")
    return predict_next(lines, model)


def next_word_model_lookup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each typed phrase with the words that the stored model suggests after it, most probable first."""
    out = out_dir or work_path(spark, "next_word_model_lookup")
    write_model(next_word_model_from_counts(ngram_counts_frame(spark, base_dir), order="count"), out)
    typed = read_table(spark, base_dir, "typed_phrases").select(
        "request_id", F.coalesce(F.array_join(word_tokens(F.col("typed")), " "), F.lit("")).alias("phrase")
    )
    found = F.transform(F.map_entries("words"), lambda e: F.struct((-e["value"]).alias("less"), e["key"].alias("word")))
    ranked = F.transform(F.array_sort(found), lambda e: F.struct(e["word"].alias("word"), (-e["less"]).alias("probability")))
    model = spark.read.parquet(out).select("phrase", ranked.alias("words"))
    none = F.array().cast("array<struct<word:string,probability:double>>")
    return typed.join(model, "phrase", "left").select("request_id", "phrase", F.coalesce("words", none).alias("words"))


def next_word_model_accuracy(spark: SparkSession, base_dir: str, held_out: int = 10) -> DataFrame:
    """How often the model suggests the word that follows, on every ``held_out``-th line, by number of words before it.

    The model is built from the other lines only.
    """
    lines = tokenized_lines(spark, base_dir)
    test = F.coalesce(F.col("line_id") % held_out == 0, F.lit(False))
    model = next_word_model_from_counts(count_ngrams(lines.where(~test)), order="count")
    # at most five words for each phrase, best first
    entry = F.struct((-F.col("cnt")).alias("less"), "word")
    stored = model.groupBy("phrase").agg(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["word"]).alias("words"))
    runs = lines.where(test).select(F.explode(ngrams(F.col("tokens"), PHRASE_WORDS + 1)).alias("run")).where(F.contains("run", F.lit(" ")))
    targets = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).select(
        F.regexp_extract("run", "^(.*) ", 1).alias("phrase"), F.substring_index("run", " ", -1).alias("word"), "n"
    )
    checked = targets.join(stored, "phrase", "left").withColumn("context_words", F.size(F.split("phrase", " ")))
    total = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).cast("bigint")
    counted = checked.groupBy("context_words").agg(
        total(F.lit(True)).alias("targets"), total(F.col("words").isNotNull()).alias("covered"),
        total(F.get("words", 0) == F.col("word")).alias("top1"), total(F.array_contains("words", F.col("word"))).alias("top5"),
    )
    sizes = spark.range(1, PHRASE_WORDS + 1).select(F.col("id").cast("int").alias("context_words"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return sizes.join(counted, "context_words", "left").select("context_words", *[zero(c) for c in ("targets", "covered", "top1", "top5")])
