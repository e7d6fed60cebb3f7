"""Best-fit packing of whole documents into as few training sequences as possible.

Only documents longer than a sequence are split. Spark builds a histogram of piece lengths,
``packing_plan`` solves the bin packing problem for it, and each piece is assigned a slot in the
plan by its rank among pieces of the same length. Packing is therefore global across the corpus.
"""

import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from feedtide.llm.arrays import (
    to_list_array,
    segment_ids,
    concat_ranges,
    segment_starts,
)
from feedtide.llm.expressions import coalesce_empty
from feedtide.llm.packing_plan import Configuration, plan_sequences
from feedtide.llm.rows import nest_rows, unnest_rows, with_rank
from feedtide.llm.subwords import SubwordTokenizer
from feedtide.llm.tasks import Columns, map_column
from feedtide.schemas import BINARY, INT, LONG, extend_schema, make_schema
from feedtide.workspace import checkpoint_reliably

# Tokenization uses about ten times as much memory as the input text.
_BYTES_PER_BATCH = 2**22
_PIECE_SCHEMA = make_schema(piece=INT, start=LONG, length=LONG, ids_crc32=LONG)
_SLOT_COLUMNS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)


def pack_documents(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    capacity: int,
    end_id: int,
    keep_ids: bool = False,
) -> DataFrame:
    """Run ``split_into_pieces`` followed by ``pack_pieces``. Empty input yields no pieces."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer, capacity, end_id, keep_ids), capacity
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    capacity: int,
    end_id: int,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id``, and split into pieces of ``capacity`` tokens.

    Only a document's first piece can be shorter. Returns ``doc_id``, a zero-based ``piece`` index,
    ``start`` (the token offset in the document), ``length`` and ``ids_crc32``. ``keep_ids`` adds
    ``ids``, the little-endian 32-bit token ids that the checksum covers.

    A null or empty text yields one piece containing ``end_id``. Duplicate rows yield duplicate
    pieces, and a null ``doc_id`` stays null. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one id, not {capacity}")
    schema = extend_schema(_PIECE_SCHEMA, ids=BINARY) if keep_ids else _PIECE_SCHEMA

    def tokenize_and_split(texts: pa.Array) -> Columns:
        ids, n_ids = tokenizer.encode(texts)
        ids = np.insert(ids, np.cumsum(n_ids), end_id).astype("<u4", copy=False)
        n_pieces = n_ids // capacity + 1
        piece_idx = concat_ranges(0, n_pieces)
        end = (n_ids % capacity + 1)[segment_ids(n_pieces)] + piece_idx * capacity
        length = np.minimum(end, capacity)
        piece_bytes = [
            piece_ids.tobytes()
            for piece_ids in np.split(ids, segment_starts(length)[1:])
        ]
        fields = [
            piece_idx.astype(np.int32),
            end - length,
            length,
            [*map(zlib.crc32, piece_bytes)],
        ]
        pieces = pa.StructArray.from_arrays(
            [*fields, piece_bytes][: len(schema)], schema.names
        )
        return [to_list_array(pieces, n_pieces)]

    texts = docs.select("doc_id", coalesce_empty("text").alias("text"))
    doc_pieces = map_column(
        texts,
        "text",
        tokenize_and_split,
        make_schema(pieces=ArrayType(schema)),
        _BYTES_PER_BATCH,
    )
    return doc_pieces.select("doc_id", inline("pieces"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and the ``offset`` within it to ``split_into_pieces`` output.

    Every row, including duplicates, gets its own slot, and sequences have no gaps. Pieces of equal
    length are ordered by hash, so the result does not depend on row order or partitioning.
    """
    sort_hash = xxhash64("doc_id", "piece", "start", "ids_crc32")
    nested = checkpoint_reliably(
        nest_rows(pieces, length=col("length"), draw=sort_hash)
    )
    # The histogram and plan sizes are bounded by the capacity, regardless of the number of pieces.
    plan = plan_sequences(dict(nested.groupBy("length").count().collect()), capacity)
    slots = broadcast(pieces.sparkSession.createDataFrame(_build_slot_table(plan)))

    rank = col("rank")
    per_sequence = col("per_sequence")
    ranked = with_rank(nested, ["length"], ["draw"]).join(slots, "length")
    matched = ranked.where((col("first_rank") <= rank) & (rank < col("end_rank")))
    relative_rank = rank - col("first_rank")
    position_columns = {
        "sequence_id": col("first_sequence")
        + call_function("div", relative_rank, per_sequence),
        "offset": col("first_offset") + relative_rank % per_sequence * col("length"),
    }
    return unnest_rows(matched.withColumns(position_columns), *position_columns)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces packed with ``keep_ids`` into per-sequence ``ids``, ``doc_ids``, ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return packed_pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Build a table of the piece rank range assigned to each length in each configuration."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, group in itertools.groupby(configuration):
            per_sequence = len(list(group))
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * n_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), _SLOT_COLUMNS)
