"""Pack tokenised documents into fixed-length training sequences without splitting documents that fit.

A single bin-packing plan is computed for the whole corpus from the histogram of piece lengths. Pieces are then
numbered in length order, and each piece's placement is derived from its row number and the plan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.columns import column, unique_column_name
from spokehouse.llm.batches import lengths_to_offsets
from spokehouse.llm.bin_plan import PlacementRun, plan_bins
from spokehouse.llm.corpus import row_hash
from spokehouse.llm.numbering import number_rows
from spokehouse.sources.scratch import ScratchDir


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` column, replacing existing columns of those names.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of equal length are
    assigned in row hash order, and duplicate rows are each placed. A length outside 1 to ``capacity`` is an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hash_col = unique_column_name(pieces, "content")
    row_number_col = unique_column_name(pieces, "number")
    with ScratchDir(pieces.sparkSession) as scratch:
        hashed_df = scratch.store(pieces.withColumn(hash_col, row_hash(pieces)))
        runs = plan_bins(dict(hashed_df.groupBy("length").count().collect()), capacity)
        numbered_df = number_rows(
            hashed_df, [F.col("length"), F.col(hash_col)], row_number_col
        )

    # The plan has only a few runs per length and distinct bin layout, so its size is bounded by the capacity.
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(
        np.array(sorted(runs), np.int64).reshape(-1, len(PlacementRun._fields))
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def compute_placement(row_numbers: pa.Array) -> pa.Array:
        length, first_bin, num_bins, per_bin, offset = broadcast_plan.value.T
        run_offsets = lengths_to_offsets(num_bins * per_bin)
        run_index = run_offsets.searchsorted(row_numbers.to_numpy(), side="right") - 1
        bin_index, item_index = np.divmod(
            row_numbers.to_numpy() - run_offsets[run_index], per_bin[run_index]
        )
        fields = [
            first_bin[run_index] + bin_index,
            offset[run_index] + item_index * length[run_index],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return numbered_df.withColumn(
        row_number_col, compute_placement(row_number_col)
    ).select(*map(column, pieces.columns), f"{row_number_col}.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return ``(sequence_id, length, ids, pieces)`` with the concatenated token ids and each piece's position."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    layout = F.transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select(
        "sequence_id", "length", ids.alias("ids"), layout.alias("pieces")
    )
