"""Pack tokenised pieces into as few training sequences as possible, without splitting any piece further.

Packing uses only the lengths. They are hash-partitioned into shards of bounded size, so every shard gets a similar
length distribution regardless of input order, and each shard is solved by bin completion. The least-filled
sequences from all shards are then pooled and repacked to recover the efficiency lost to sharding.
"""

import math
from collections import defaultdict
from itertools import accumulate, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from vitalstrata.llm import bin_completion
from vitalstrata.llm.batches import ship_library
from vitalstrata.operators.frames import union_all
from vitalstrata.sources.scratch import materialized

SEQUENCE_LENGTH = 4096
SHARD_PIECES = 16_384
SEARCH_STEPS = 300_000

_REPACK_FRACTION = 0.2
_PLACEMENT_SCHEMA = "piece_key bigint, length bigint, sequence_id bigint, offset bigint, reopened boolean"


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_pieces: int = SHARD_PIECES,
    search_steps: int = SEARCH_STEPS,
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``. Sequences fill contiguously from 0.

    Existing columns with those two names are overwritten; other columns pass through. Duplicate rows are separate
    pieces. A row whose length is null, below 1 or above ``sequence_length`` gets its own sequence, and empty input
    returns an empty result. ``search_steps`` limits the search in each shard; at the limit, the best complete
    packing found so far is used, so every piece is placed.
    """
    ship_library(pieces.sparkSession)
    # Materialise the generated keys before use so that task retries cannot change them.
    keyed = materialized(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("piece_key")
        )
    )
    is_packable = col("row.length").between(1, sequence_length - 1).eqNullSafe(True)
    lengths = keyed.filter(is_packable).select("piece_key", "row.length")
    placements = _assign_placements(
        lengths, sequence_length, shard_pieces, search_steps
    )
    # Use placements as the build side of a shuffle hash join, so the wide rows stream without sorting or spilling.
    packed = keyed.filter(is_packable).join(
        placements.hint("shuffle_hash"), "piece_key"
    )
    singletons = keyed.filter(~is_packable).withColumns(
        {"sequence_id": col("piece_key"), "offset": lit(0)}
    )
    output_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        packed.unionByName(singletons).select(output_row.alias("row")).select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, length, ids, pieces`` per sequence. The packed pieces must include their ``ids``.

    ``pieces`` lists each part's ``offset, length, doc_id, piece`` in order, for building an attention mask.
    """
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts", lit(b""), lambda ids, part: concat(ids, part["ids"])).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _assign_placements(
    lengths: DataFrame, sequence_length: int, shard_pieces: int, search_steps: int
) -> DataFrame:
    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, sequence_length, search_steps)

    def shard_and_pack(pieces: DataFrame, n_pieces: int) -> DataFrame:
        shard = pmod(
            xxhash64("piece_key"), lit(max(math.ceil(n_pieces / shard_pieces), 1))
        )
        sharded = pieces.select("piece_key", "length", shard.alias("shard"))
        return materialized(
            sharded.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)
        )

    final_placements, n_pieces, is_sequence_start = (
        [],
        lengths.count(),
        col("offset") == 0,
    )
    placements = shard_and_pack(lengths, n_pieces)
    while n_pieces > shard_pieces:
        to_repack = placements.filter("reopened")
        n_repack_pieces, n_repack_sequences = to_repack.agg(
            count("*"), count_if(is_sequence_start)
        ).first()
        if not 0 < n_repack_pieces <= n_pieces // 2:
            break
        repacked = shard_and_pack(to_repack, n_repack_pieces)
        if repacked.filter(is_sequence_start).count() > n_repack_sequences:
            break
        final_placements.append(placements.filter(~col("reopened")))
        placements, n_pieces = repacked, n_repack_pieces
    return union_all([*final_placements, placements]).select(
        "piece_key", "sequence_id", "offset"
    )


def _pack_shard(shard: pa.Table, capacity: int, search_steps: int) -> pa.Table:
    sorted_shard = shard.sort_by("piece_key")
    lengths = sorted_shard["length"].to_pylist()
    keys_by_length = defaultdict(list)
    for key, length in zip(sorted_shard["piece_key"].to_pylist(), lengths, strict=True):
        keys_by_length[length].append(key)

    placements = []
    for sequence in sorted(
        bin_completion.pack(lengths, capacity, search_steps), key=sum
    ):
        keys = [keys_by_length[length].pop() for length in sequence]
        should_repack = sum(sequence) < capacity and len(
            placements
        ) < _REPACK_FRACTION * len(lengths)
        placements += zip(
            keys,
            sequence,
            repeat(keys[0]),
            accumulate(sequence, initial=0),
            repeat(should_repack),
        )
    return pa.table(
        list(map(list, zip(*placements))),
        ["piece_key", "length", "sequence_id", "offset", "reopened"],
    )
