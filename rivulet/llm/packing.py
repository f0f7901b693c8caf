"""Best-fit packing of documents into training sequences of several permitted lengths.

Lengths are tokens of a byte-level byte-pair vocabulary. A caller with another model gives
a column with its token counts; without one, UTF-8 bytes are packed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.token_counts import default_vocabulary, with_token_counts
from rivulet.session import run_dir
from rivulet.sources.landing import read_table

CAPACITIES = (2048, 4096, 8192, 16384)
GROUP_PIECES = 50_000


def sequence_cost(capacity: int) -> float:
    """Cost of one sequence: work grows with its length, attention with the square."""
    return capacity * (1 + capacity / 65536) + 64


def pack(lengths: np.ndarray, capacities=CAPACITIES, cost=sequence_cost) -> tuple[np.ndarray, np.ndarray]:
    """Bin and start position of each piece; every length is 1 to ``max(capacities)``.

    Pieces go longest first into the open bin that they leave with the least room,
    whatever its size. If none has room, a bin opens in the size with the least cost for
    each token that it can still receive: the piece itself, and as much of the rest as fits.
    """
    sizes = sorted(capacities)
    costs = {size: cost(size) for size in sizes}
    room_bins = [[] for _ in range(sizes[-1] + 1)]
    rooms = 0  # bit r is set while a bin with r free tokens is open
    bins, starts = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used, opened = [], []
    rest = int(lengths.sum())
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        rest -= length
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = room_bins[room].pop()
            if not room_bins[room]:
                rooms ^= 1 << room
        else:
            room = min(
                (size for size in sizes if size >= length),
                key=lambda size: costs[size] / min(size, length + rest),
            )
            chosen = len(used)
            used.append(0)
            opened.append(room)
        bins[at], starts[at] = chosen, used[chosen]
        used[chosen] += length
        if room > length:
            room_bins[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, starts


def pack_documents(docs: DataFrame, capacities=CAPACITIES, length: Column | None = None) -> DataFrame:
    """Packing plan of ``docs`` (doc_id, text): one row for each piece of a document.

    Documents longer than the largest sequence are cut into full sequences and a rest.
    Every token gets exactly one place. Columns: doc_id, piece (from 0), start and length
    in the document, sequence_id, position in the sequence, and capacity: the smallest
    permitted length that holds what the sequence got. NULL and empty texts have nothing
    to pack and no row; repeated rows are packed as often as they occur.

    Pieces are dealt by hash into groups of about ``GROUP_PIECES``, and each group is packed
    on its own, so memory is bounded and at most a few sequences a group stay part-filled.
    Only ids and lengths are shuffled. They are written first, so texts are measured once.
    """
    largest = max(capacities)
    size = F.octet_length("text") if length is None else length
    path = run_dir(docs.sparkSession, "lengths")
    measured = docs.select("doc_id", F.coalesce(size.cast("long"), F.lit(0)).alias("total"))
    measured.where("total > 0").write.parquet(path)
    sized = docs.sparkSession.read.parquet(path)
    pieces = sized.select(
        "doc_id", "total", F.posexplode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(largest))).alias("piece", "start")
    ).select("doc_id", "piece", "start", F.least(F.lit(largest), F.col("total") - F.col("start")).alias("length"))
    count = sized.agg(F.sum(F.ceil(F.col("total") / largest))).first()[0] or 0
    groups = max(1, -(-int(count) // GROUP_PIECES))
    schema = "doc_id long, piece int, start long, length long, sequence_id long, position long, capacity int"
    sizes = np.array(sorted(capacities))

    def pack_group(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        lengths = rows.column("length").to_numpy()
        bins, position = pack(lengths, capacities)
        filled = np.bincount(bins, lengths)[bins]
        capacity = sizes[np.searchsorted(sizes, filled)]
        kept = rows.select(["doc_id", "piece", "start", "length"])
        for name, values, kind in (
            ("sequence_id", (key[0].as_py() << 32) + bins, pa.int64()),
            ("position", position, pa.int64()), ("capacity", capacity, pa.int32()),
        ):
            kept = kept.append_column(name, pa.array(values, kind))
        return kept

    group = F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(pack_group, schema)


def pack_tokens(docs: DataFrame, vocabulary: str | None = None, capacities=CAPACITIES) -> DataFrame:
    """Packing plan of ``docs`` (doc_id, text) by tokens of the vocabulary at this path."""
    counted = with_token_counts(docs.select("doc_id", "text"), vocabulary or default_vocabulary(), keep_text=False)
    return pack_documents(counted, capacities, F.col("n_tokens"))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Packing plan of all documents."""
    return pack_tokens(read_table(spark, root, "documents"))
