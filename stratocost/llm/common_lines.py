"""Line deduplication: lines that many documents share are dropped everywhere.

Lines are exploded and compared by the hash of their normalised text.  Hashes
found in enough distinct documents are common.  Their places go back to
the documents, which are put together again from the lines that are left.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocost.llm.tables import keep, look_up, read_table
from stratocost.llm.words import blocks

DOCUMENTS = 10  # a line in so many documents is common
CHARACTERS = 1  # shorter lines are never common
WHITE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(line: Column) -> Column:
    """``line`` without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, CAPITALS, CAPITALS.lower()))


def common_lines(lines: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """Keys of ``lines`` (document, key) that at least ``documents`` documents hold, with their number n."""
    return lines.groupBy("key").agg(F.count_distinct("document").alias("n")).where(F.col("n") >= documents)


def without_common_lines(docs: DataFrame, documents: int = DOCUMENTS, characters: int = CHARACTERS) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_lines, n_dropped and the text that is kept.

    Lines end at ``\\n`` alone.  A null or empty text is one empty line, and so
    is what a text without other lines keeps.  Lines are compared whole, however
    long the text; they are told apart by a 64-bit hash.  Rows that agree in id and
    text are one document when documents are counted, but each gets its row.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("document", F.xxhash64("doc_id", "text"))
    keys = F.transform(F.transform(F.split("text", "\n"), normalised), lambda k: F.when(F.char_length(k) >= characters, F.xxhash64(k)))
    lines = keep(docs.select("document", F.posexplode(keys).alias("place", "key")).where("key IS NOT NULL"), "lines")
    common = keep(common_lines(lines, documents), "common-lines")
    cuts = look_up(lines, common, ["key"], lines.count()).groupBy("document").agg(F.collect_set("place").alias("cuts"))

    def cut(batches):
        for block in blocks(batches):
            rows = []
            for text, places in zip(block.column("text").to_pylist(), block.column("cuts").to_pylist()):
                every, gone = text.split("\n"), set(places or ())
                kept = [line for place, line in enumerate(every) if place not in gone] if gone else every
                rows.append((len(every), len(every) - len(kept), "\n".join(kept)))
            sizes, dropped, texts = zip(*rows)
            yield pa.record_batch([block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())], names=["doc_id", "n_lines", "n_dropped", "text"])

    return docs.join(cuts, "document", "left").select("doc_id", "text", "cuts").mapInArrow(cut, "doc_id long, n_lines long, n_dropped long, text string")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: their lines, how many of them are common, and the digest of the rest."""
    kept = without_common_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
