"""Language-model scores by deleted interpolation.

The probability of a word after its context mixes the relative frequencies of n-grams of every length. How
much each length counts depends on how often the context was seen. These weights are learned by
expectation-maximisation on a part of the training texts whose own counts are left out ("deleted") meanwhile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.ngram_blocks import Sequences, count_sequences, hash_bits, token_blocks, unpacked

#: Steps per doubling in which ratios of probabilities are told apart when the weights are learned.
RATIO_STEPS = 4
FREQUENCIES = 64
SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def estimates(counts: np.ndarray, sequences: Sequences, n_tokens: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Per token: the bucket of its context's frequency, and one probability per length of n-gram.

    `counts` holds the frequency of each of the block's sequences. Single words are smoothed so that unknown ones
    are possible. Buckets rank the longest context that was seen by the binary logarithm of its frequency.
    """
    found = counts[sequences.index]
    chances = np.zeros(found.shape)
    chances[0] = (found[0] + 0.5) / (n_tokens + 0.5 * (n_words + 1))
    bucket = np.zeros(found.shape[1], np.int64)
    for length in range(1, len(found)):
        context = np.roll(found[length - 1], 1)
        seen = context > 0
        np.divide(found[length], context, out=chances[length], where=seen)
        bucket[seen] = length * FREQUENCIES + np.log2(context[seen]).astype(np.int64)
    return bucket, chances


def counted_blocks(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each block with the counts of its sequences, ordered by hash range."""
    found = answers.groupBy(F.col("block").alias("of")).agg(F.array_sort(F.collect_list(F.struct("hash_range", "total", "held"))).alias("answers"))
    return blocks.join(found, F.col("of") == F.col("block")).drop("of", "block")


def rows_of(batches: Iterator[pa.RecordBatch], order: int, bits: int) -> Iterator[tuple[dict, Sequences, np.ndarray]]:
    """Each block with its sequences and the positions that are no start mark."""
    for batch in batches:
        for number in range(len(batch)):
            row = {name: batch[name][number] for name in batch.schema.names}
            sequences = Sequences(row["words"].as_py(), row["codes"].as_py(), row["lengths"].values.to_numpy(), order, bits)
            scored = np.ones(sequences.index.shape[1], bool)
            scored[sequences.starts] = False
            yield row, sequences, scored


def joined(answers: pa.ListScalar, name: str) -> np.ndarray:
    return np.concatenate([unpacked(answer[name], np.int64) for answer in answers.as_py()])


def held_out_cells(counted: DataFrame, order: int, bits: int, n_tokens: int, n_words: int) -> pd.DataFrame:
    """Tokens of the deleted blocks, counted by bucket and by rounded ratios of their probabilities.

    The probabilities leave these blocks' own counts out. Rounding bounds the number of cells whatever the
    size of the corpus; within a cell the mean ratios are exact.
    """
    ratios = [f"ratio{length}" for length in range(2, order + 1)]
    steps = [f"step{length}" for length in range(2, order + 1)]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, sequences, scored in rows_of(batches, order, bits):
            counts = joined(row["answers"], "total") - joined(row["answers"], "held")
            bucket, chances = estimates(counts, sequences, n_tokens, n_words)
            part = pd.DataFrame({"bucket": bucket[scored]})
            for name, step, chance in zip(ratios, steps, chances[1:]):
                part[name] = chance[scored] / chances[0][scored]
                part[step] = np.where(part[name] > 0, np.round(np.log2(part[name].where(part[name] > 0, 1)) * RATIO_STEPS) + 1000, 0).astype(np.int64)
            groups = part.groupby(["bucket", *steps])
            yield pa.RecordBatch.from_pandas(groups[ratios].sum().assign(n=groups.size()).reset_index(), preserve_index=False)

    schema = ", ".join(["bucket bigint", *[f"{name} bigint" for name in steps], *[f"{name} double" for name in ratios], "n bigint"])
    found = counted.where("deleted").mapInArrow(cells, schema)
    sums = found.groupBy("bucket", *steps).agg(*[F.sum(name).alias(name) for name in [*ratios, "n"]]).toPandas()
    sums[ratios] = sums[ratios].div(sums["n"], axis=0)
    return sums.sort_values(["bucket", *steps], ignore_index=True)


def learn_weights(cells: pd.DataFrame, order: int, rounds: int = 100) -> np.ndarray:
    """Mixture weights per bucket and length of n-gram, by expectation-maximisation on the cells.

    One imagined token per usable length keeps every weight above zero. A bucket without held-out tokens takes
    the weights of the next lower one.
    """
    weights = np.zeros((order * FREQUENCIES, order))
    for bucket in range(len(weights)):
        usable = bucket // FREQUENCIES + 1
        mine = cells[cells["bucket"] == bucket]
        if mine.empty and bucket % FREQUENCIES:
            weights[bucket] = weights[bucket - 1]
            continue
        n = mine["n"].to_numpy(float)
        ratios = np.column_stack([np.ones(len(mine)), mine[[f"ratio{length}" for length in range(2, usable + 1)]].to_numpy(float)])
        share = np.full(usable, 1 / usable)
        for _ in range(rounds):
            parts = ratios * share
            share = (n @ (parts / parts.sum(1, keepdims=True)) + 1) / (n.sum() + usable)
        weights[bucket, :usable] = share
    return weights


def interpolated_scores(docs: DataFrame, trained: Column, deleted: Column, order: int = 3) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts marked as `trained`.

    `deleted` marks the part of them that the mixture weights are learned on. Words are separated by ASCII white
    space, A-Z count as a-z, and an end mark after each text is a token too. Returns doc_id, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (smoothed single words) and score. Null and empty texts
    have the end mark alone; repeated rows and null ids are kept; other columns are ignored. A single text takes
    some 100 bytes of memory a word in one task.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", trained.alias("trained"), (trained & deleted).alias("deleted"))
    blocks = token_blocks(rows)
    bits, range_bits = hash_bits(blocks, order)
    answers = count_sequences(blocks, order, bits, range_bits)
    learned = F.expr("aggregate(zip_with(lengths, trained, (n, used) -> if(used, n - 1, 0L)), 0L, (a, n) -> a + n)")
    n_tokens = blocks.agg(F.sum(learned)).first()[0] or 0
    n_words = answers.agg(F.sum("n_words")).first()[0] or 0
    counted = counted_blocks(blocks, answers)
    weights = learn_weights(held_out_cells(counted, order, bits, n_tokens, n_words), order)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, sequences, scored in rows_of(batches, order, bits):
            counts = joined(row["answers"], "total")
            bucket, chances = estimates(counts, sequences, n_tokens, n_words)
            mixed = (weights.T[:, bucket] * chances).sum(0)
            per_text = [np.add.reduceat(np.where(scored, values, 0), sequences.starts) for values in (
                counts[sequences.index[0]] > 0, np.log10(chances[0]), np.log10(mixed))]
            yield pa.record_batch([row["doc_ids"].values, pa.array(row["lengths"].values.to_numpy() - 1), pa.array(per_text[0], pa.int64()),
                                   *map(pa.array, per_text[1:])], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return counted.mapInArrow(score, SCORES).withColumn("train_tokens", F.lit(n_tokens).cast("bigint"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by a checksum of the id, is held out of the training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    number = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0))
    held_out = number % 5 == 1
    scores = interpolated_scores(docs, ~held_out, F.floor(number / 5) % 5 == 0)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
