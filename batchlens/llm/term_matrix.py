"""A sparse matrix of documents and words, in shards that are compressed by row.

A shard holds the rows of some documents one after another: ``starts`` says
where each row starts, ``terms`` and ``counts`` hold the words of a row and how
often they occur. Terms are numbers from one dictionary for all shards.

Each task first numbers the words of its own shards, so a word is sent to the
common dictionary once per shard and not once per occurrence. The numbers that
come back then replace the shard's own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.session import new_output_dir, shared_dir

# A shard is closed when it has so many entries.
SHARD_ENTRIES = 1 << 20


_INTS = pa.list_(pa.int32())


def _own_shards(entries: int):
    """A function that builds shards with word numbers of their own from batches of ``row`` and ``text``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        rows, starts, terms, counts, words = [], [0], [], [], {}

        def closed() -> pa.RecordBatch:
            joined = pa.concat_arrays(rows)
            return pa.record_batch({"shard": pa.array([shard]), "rows": pa.ListArray.from_arrays([0, len(joined)], joined),
                                    "starts": pa.array([starts], _INTS), "terms": pa.array([terms], _INTS),
                                    "counts": pa.array([counts], _INTS), "words": pa.array([list(words)], pa.list_(pa.binary()))})

        for batch in batches:
            first = 0
            for i, text in enumerate(batch.column(1).to_pylist()):
                # Splitting bytes splits at ASCII white space alone.
                found = Counter(text.encode().split())
                terms += [words.setdefault(word, len(words)) for word in found]
                counts += found.values()
                starts.append(len(terms))
                if len(terms) >= entries:
                    rows.append(batch.column(0)[first:i + 1])
                    yield closed()
                    first, shard = i + 1, shard + 1
                    rows, starts, terms, counts, words = [], [0], [], [], {}
            if first < batch.num_rows:
                rows.append(batch.column(0)[first:])
        if rows:
            yield closed()

    return build


def document_term_matrix(docs: DataFrame, text: Column, row: Column, entries: int = SHARD_ENTRIES) -> DataFrame:
    """The words of all documents as shards: ``shard``, ``rows``, ``starts``, ``terms`` and ``counts``.

    Words are runs of characters other than ASCII white space, case-sensitive.
    ``row`` is a struct that stands for each document in ``rows``; ``text`` must
    not be null. ``starts`` has one value more than ``rows``: the end of the last
    one. An empty text has an empty row.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    source = docs.select(row.alias("row"), text.alias("text"))
    ints = T.ArrayType(T.IntegerType())
    schema = (T.StructType().add("shard", "long").add("rows", T.ArrayType(source.schema["row"].dataType)).add("starts", ints)
              .add("terms", ints).add("counts", ints).add("words", T.ArrayType(T.BinaryType())))
    path = new_output_dir(spark, "shards")
    source.mapInArrow(_own_shards(entries), schema).write.parquet(path)
    shards = spark.read.schema(schema).parquet(path)
    own = shards.select("shard", F.posexplode("words").alias("own", "word"))
    dictionary = own.select("word").distinct().withColumn("term", F.monotonically_increasing_id()).checkpoint()
    numbers = (own.join(dictionary, "word").groupBy("shard")
               .agg(F.sort_array(F.collect_list(F.struct("own", "term"))).alias("numbers"))
               .select("shard", F.transform("numbers", lambda n: n["term"]).alias("numbers")))
    # Shards of empty texts alone have no words.
    return shards.drop("words").join(numbers, "shard", "left").select(
        "shard", "rows", "starts", F.transform("terms", lambda t: F.get("numbers", t)).alias("terms"), "counts")


def row_totals(matrix: DataFrame) -> DataFrame:
    """One row per document of a matrix: the fields given for it, ``words`` (the row's sum) and ``distinct_words`` (its entries)."""
    fields = matrix.schema["rows"].dataType.elementType.fields

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, starts, counts in zip(*batch.columns):
                starts = starts.values.to_numpy()
                sums = np.concatenate([[0], np.cumsum(counts.values.to_numpy(), dtype=np.int64)])[starts]
                yield pa.record_batch([*rows.values.flatten(), pa.array(np.diff(sums)), pa.array(np.diff(starts).astype(np.int64))],
                                      names=[*[f.name for f in fields], "words", "distinct_words"])

    schema = T.StructType([*fields, T.StructField("words", T.LongType()), T.StructField("distinct_words", T.LongType())])
    return matrix.select("rows", "starts", "counts").mapInArrow(totals, schema)
