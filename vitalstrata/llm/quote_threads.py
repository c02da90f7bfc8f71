"""Reconstruct conversations from the quoted text in replies, as found in email and forum posts.

The input schema is ``(message_id, sent, role, text)``, where ``sent`` is any sortable value. A passage is a
paragraph at a single ``>`` quote depth. Passages are lowercased and stripped of quote markers and whitespace before
hashing, so a rewrapped quote still matches its source. Each quote resolves to the latest earlier message containing
it as original text. A message's parent is the source of its longest resolved quote at the shallowest depth.

A message with null or empty text has no quotes and starts a conversation. Long texts are not truncated. Null
``sent`` values sort last, and ties are broken by id. Exact duplicate rows are deduplicated; rows that differ are
separate messages, even with a null or duplicate id. Other columns are ignored, and empty input produces empty output.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    inline,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from vitalstrata.llm.columns import skew_safe_left_join, text_or_empty
from vitalstrata.operators.frames import with_columns_evaluated_once, literal_table
from vitalstrata.sources.scratch import materialized

MAX_TURNS = 256

# Java runs the atomic group "(?>.*)" as one tight loop, but evaluates the equivalent ".*+" step by step.
# Matches are contiguous: each captures a quote marker without its leading whitespace, or the rest of the line.
_QUOTE_MARKER_OR_TEXT = r"(?d)[ \t]*+(>)|(.*\n?)"
# An attribution line such as "On Monday, Kim wrote:" just before a deeper quote, in English, German, French or Spanish.
_ATTRIBUTION_VERB = r"\b(?:wrote|writes|schrieb.{0,80}|a écrit|escribió) ?:"
_ATTRIBUTION = (
    r"(?md)^(>*+)(?=(?>.*)(?<=[: \t])).{0,200}"
    + _ATTRIBUTION_VERB
    + r"[ \t]*+(?=\n(?:>*[ \t]*\n)?\1>)"
)
_PASSAGE = r"(?md)^(>*+)[ \t]*+\S(?>.*)(?:\n\1(?!>)[ \t]*+\S(?>.*))*+"
_LONG_SENTENCE = "[^.!?]{20,}"
_QUOTED_BLOCK = r"(?md)^(?:[ \t]*+\n)?>(?>.*)(?:\n(?:>(?>.*)|[ \t]*+$))*+"
_ROWS_PER_PARTITION_BITS = 33


def link_replies(messages: DataFrame) -> DataFrame:
    """Return ``message_no, parent_no, thread_no, conversation_no, turn, message_id, role, text`` for each message.

    ``message_no`` is a zero-based sequence number in send order, referenced by the other ``*_no`` columns. A thread
    is a full reply tree, and ``turn`` is the depth from its root. A conversation is one path through the tree: the
    first reply to a message continues that message's conversation, and each later reply starts a new one. ``text``
    has quotes and attribution lines removed.
    """
    # Materialize so that texts are parsed only once and a task retry cannot change the generated row ids.
    parsed = materialized(
        _parse_messages(messages).withColumn("row", monotonically_increasing_id())
    )
    message_numbers = _number_messages(parsed)
    parents = _find_parent_messages(
        parsed.select("row", "passages").join(message_numbers, "row"),
        message_numbers.count(),
    )
    positions = _resolve_thread_positions(
        message_numbers.select("message_no"), materialized(parents)
    )
    return parsed.join(message_numbers.join(positions, "message_no"), "row").select(
        *positions.columns, "message_id", "role", "text"
    )


def assemble_conversations(
    linked_messages: DataFrame, max_turns: int = MAX_TURNS
) -> DataFrame:
    """Aggregate ``link_replies`` output into ``thread_no, conversation_no, first_turn, answers_no, messages``.

    ``messages`` lists ``turn, message_no, message_id, role, text`` in reply order. Conversations are split into
    rows of at most ``max_turns`` turns to bound row size. ``answers_no`` is the parent of the row's first message,
    if it has one.
    """
    grouped = linked_messages.groupBy(
        "thread_no", "conversation_no", floor(col("turn") / max_turns).alias("part")
    )
    return grouped.agg(
        F.min("turn").alias("first_turn"),
        min_by("parent_no", "turn").alias("answers_no"),
        sort_array(
            collect_list(struct("turn", "message_no", "message_id", "role", "text"))
        ).alias("messages"),
    ).drop("part")


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Return ``message_id, sent, role``, a ``digest`` of role and text, ``text`` without quotes, and ``passages``."""

    def parse_paragraph(passage: Column) -> Column:
        content = regexp_replace(replace(lower(passage), lit(" ")), r"[>\s\p{Z}]+", "")
        return struct(
            length(regexp_extract(passage, "^>*", 0)).alias("depth"),
            content.alias("letters"),
        )

    lf_text = replace(
        replace(text_or_empty(), lit("\r\n"), lit("\n")), lit("\r"), lit("\n")
    )
    clean_text = regexp_replace(
        regexp_replace(lf_text, _QUOTE_MARKER_OR_TEXT, "$1$2"), _ATTRIBUTION, "$1"
    )
    digest = unhex(
        sha2(to_json(struct("role", sha2(col("text").cast("string"), 256))), 256)
    )
    cleaned = messages.select(
        "message_id", "sent", "role", digest.alias("digest"), clean_text.alias("text")
    )
    parsed = with_columns_evaluated_once(
        cleaned,
        paragraphs=transform(
            regexp_extract_all("text", lit(_PASSAGE), 0), parse_paragraph
        ),
    )
    unquoted_text = btrim(regexp_replace("text", _QUOTED_BLOCK, ""), lit(" \t\n"))
    return parsed.withColumns(
        {"text": unquoted_text, "passages": _fingerprint_passages(col("paragraphs"))}
    ).drop("paragraphs")


def _fingerprint_passages(paragraphs: Column) -> Column:
    """Compute ``(depth, hash, weight)`` fingerprints from a message's ``(depth, letters)`` paragraphs.

    Original text and direct quotes (depths 0 and 1) get two extra kinds of fingerprint. One per long sentence lets
    partial quotes match. Another covers all text at that depth together with the next depth, which disambiguates
    identical replies, such as "Yes", by the text they quote.
    """

    def extract_sentences(passage: Column) -> Column:
        sentences = regexp_extract_all(passage["letters"], lit(_LONG_SENTENCE), 0)
        return transform(
            sentences, lambda sentence: passage.withField("letters", sentence)
        )

    def concat_at_depth(depth: int) -> Column:
        contents = F.filter(paragraphs, lambda passage: passage["depth"] == depth)[
            "letters"
        ]
        return nullif(array_join(contents, ""), lit(""))

    def build_context_entry(depth: int) -> Column:
        content = concat(concat_at_depth(depth), lit(" "), concat_at_depth(depth + 1))
        return struct(lit(depth).alias("depth"), content.alias("letters"))

    def hash_passage(passage: Column) -> Column:
        depth = passage["depth"]
        content = passage["letters"]
        return struct(
            depth.alias("depth"),
            xxhash64(content).alias("hash"),
            length(content).alias("weight"),
        )

    sentence_entries = flatten(
        transform(
            F.filter(paragraphs, lambda passage: passage["depth"] <= 1),
            extract_sentences,
        )
    )
    entries = concat(
        paragraphs,
        sentence_entries,
        array(build_context_entry(0), build_context_entry(1)),
    )
    return transform(
        F.filter(entries, lambda entry: entry["letters"] != ""), hash_passage
    )


def _number_messages(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages and assign sequence numbers, returning ``(row, message_no)``.

    Each number is the row's index within its partition after a global sort, plus the sizes of all earlier partitions.
    """
    deduplicated = parsed.groupBy("sent", "message_id", "digest").agg(
        F.min("row").alias("row")
    )
    ordered = deduplicated.orderBy(
        asc_nulls_last("sent"), asc_nulls_last("message_id"), "digest"
    )
    partition_id = spark_partition_id()
    local_index = monotonically_increasing_id() % 2**_ROWS_PER_PARTITION_BITS
    indexed = materialized(
        ordered.select("row", partition_id.alias("part"), local_index.alias("within"))
    )
    partition_sizes = dict(sorted(indexed.groupBy("part").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offset_lookup = literal_table(
        parsed.sparkSession, offsets, "part int, start bigint"
    )
    message_no = col("start") + col("within")
    return indexed.join(broadcast(offset_lookup), "part").select(
        "row", message_no.alias("message_no")
    )


def _find_parent_messages(messages: DataFrame, message_count: int) -> DataFrame:
    """Return ``(message_no, parent_no)`` for each message that quotes an earlier message.

    Passage keys can be heavily skewed: one passage may appear in a third of all messages. Occurrences are therefore
    bucketed into periods by message number, and each period is searched independently. A quote with no source in
    its own period falls back to the latest source from earlier periods.
    """
    message_no = col("message_no")
    is_quote = col("depth") > 0
    keys = ["hash", "weight", "period"]
    source_no = when(~is_quote, message_no)
    period = floor(message_no / (math.isqrt(message_count) + 1))
    passages = messages.select("message_no", period.alias("period"), inline("passages"))
    # Non-nullable keys stop the join below from adding a null filter, so both sides can reuse this shuffle.
    occurrences = passages.fillna(0, keys).repartition(*keys)

    starts_with_quote = min_by(is_quote, 2 * message_no - is_quote.cast("int"))
    periods = occurrences.groupBy(keys).agg(
        F.max(source_no).alias("last"), starts_with_quote.alias("quoted_first")
    )
    prior_periods_window = (
        Window.partitionBy("hash", "weight")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallback_sources = periods.withColumn(
        "carried", F.max("last").over(prior_periods_window)
    ).filter("quoted_first")

    same_period_window = (
        Window.partitionBy(keys)
        .orderBy("message_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    quotes = (
        occurrences.withColumn("near", F.max(source_no).over(same_period_window))
        .filter(is_quote)
        .join(fallback_sources, keys, "left")
    )
    resolved_quotes = quotes.withColumn("source", coalesce("near", "carried")).filter(
        col("source").isNotNull()
    )
    best_source = max_by("source", struct(-col("depth"), "weight", "source"))
    return resolved_quotes.groupBy("message_no").agg(best_source.alias("parent_no"))


def _resolve_thread_positions(messages: DataFrame, parents: DataFrame) -> DataFrame:
    """Resolve each message's root, depth and conversation by pointer doubling, using O(log n) joins for depth n."""
    message_no = col("message_no")
    is_root = col("parent_no").isNull()
    first_replies = (
        parents.groupBy("parent_no")
        .agg(F.min(message_no).alias("message_no"))
        .toDF("continues", "message_no")
    )
    positions = materialized(
        messages.join(parents, "message_no", "left")
        .join(first_replies, "message_no", "left")
        .select(
            "message_no",
            "parent_no",
            coalesce("parent_no", message_no).alias("thread_no"),
            when(col("continues").isNull(), message_no).alias("conversation_no"),
            (~is_root).cast("bigint").alias("turn"),
            is_root.alias("settled"),
        )
    )
    while not (unresolved := positions.filter(~col("settled"))).isEmpty():
        ancestors = positions.select(
            message_no.alias("thread_no"), struct(*positions.columns[2:]).alias("above")
        )
        updated = skew_safe_left_join(unresolved, ancestors, "thread_no").select(
            "message_no",
            "parent_no",
            "above.thread_no",
            coalesce("conversation_no", "above.conversation_no"),
            col("turn") + col("above.turn"),
            "above.settled",
        )
        positions = materialized(positions.filter("settled").union(updated))
    return positions.drop("settled")
