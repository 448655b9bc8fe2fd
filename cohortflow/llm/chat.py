"""Dialogues as training text, once from every speaker's point of view.

For each participant the dialogue is rendered with that speaker as the assistant
and everyone else as a named user; system messages stay system messages. Spans
mark the characters to train on: the speaker's own messages with their end mark.
Long dialogues are cut into segments that begin with some of what went before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved
from cohortflow.operators.numbering import number_rows

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNKNOWN = "unknown"
SEGMENT_MESSAGES = 4096
CONTEXT_MESSAGES = 64


def rotate_perspectives(conversations: DataFrame, segment_messages: int = SEGMENT_MESSAGES,
                        context_messages: int = CONTEXT_MESSAGES) -> DataFrame:
    """``conv_id, segment, speaker, n_messages, text, spans`` per dialogue and participant.

    Messages are ordered by turn, then role and text on ties; repeated rows are
    repeated messages. A dialogue of more than ``segment_messages`` messages goes on
    in further segments, each rendered for those who speak in it. These begin with
    context that has no spans and does not count in ``n_messages``: the system
    messages in force, which are those of the first segment and of the last earlier
    one with any, and what was said in the ``context_messages`` messages before (at
    most a segment). NULL roles speak as "unknown", NULL texts are empty messages,
    rows without a ``conv_id`` form one dialogue, and a segment with system messages
    only has no participant and no row. Control marks inside roles and texts are
    broken up, so no message can pose as another. ``spans`` are half-open character
    ranges of ``text``.
    """
    def plain(name: str, default: str):
        return F.replace(F.coalesce(F.col(name), F.lit(default)), F.lit("<|"), F.lit("< |"))

    messages = conversations.select("conv_id", "turn", plain("role", UNKNOWN).alias("role"), plain("text", "").alias("text"))
    numbered = saved(number_rows(messages, [F.col(c) for c in ("conv_id", "turn", "role", "text")], "place"), "chat_messages")
    firsts = numbered.groupBy("conv_id").agg(F.min("place").alias("first"), F.max("place").alias("final")).withColumnRenamed("conv_id", "first_of")
    segment_of = lambda place: F.floor((F.col(place) - F.col("first")) / segment_messages).cast("int")
    placed = (numbered.join(firsts, F.col("conv_id").eqNullSafe(F.col("first_of")))
              .select("conv_id", "place", "role", "text", segment_of("place").alias("said_in"), segment_of("final").alias("last_segment"),
                      ((F.col("place") - F.col("first")) % segment_messages).alias("offset")))
    # One row per later segment with system messages, and the next such segment, up to which they are in force.
    ruled = placed.where((F.col("role") == SYSTEM) & (F.col("said_in") > 0)).select("conv_id", "said_in").distinct()
    ruled = saved(ruled.select(F.col("conv_id").alias("ruled_conv"), F.col("said_in").alias("ruled_in"),
                               F.lead("said_in").over(Window.partitionBy("conv_id").orderBy("said_in")).alias("until")), "chat_rules")
    here, last = F.col("said_in"), F.col("last_segment")
    heard_in = (F.when((F.col("role") == SYSTEM) & (here == 0), F.sequence(here, last))
                .when(F.col("role") == SYSTEM, F.sequence(here, F.coalesce("until", last)))
                .when((F.col("offset") >= segment_messages - context_messages) & (here < last), F.array(here, here + 1))
                .otherwise(F.array(here)))
    segments = (placed.join(ruled, F.col("conv_id").eqNullSafe(F.col("ruled_conv")) & (here == F.col("ruled_in")), "left")
                .select("conv_id", "place", "role", "text", "said_in", F.explode(heard_in).alias("segment"))
                .groupBy("conv_id", "segment")
                .agg(F.array_sort(F.collect_list(F.struct("place", "role", "text", (here == F.col("segment")).alias("new")))).alias("messages")))
    new = F.filter("messages", lambda m: m["new"])
    speakers = F.array_sort(F.array_distinct(F.filter(new["role"], lambda r: r != SYSTEM)))
    views = segments.select("conv_id", "segment", "messages", F.size(new).alias("n_messages"), F.explode(speakers).alias("speaker"))

    own = lambda m: m["role"] == F.col("speaker")
    head = lambda m: F.concat(F.lit(START), F.when(own(m), "assistant").when(m["role"] == SYSTEM, SYSTEM)
                              .otherwise(F.concat(F.lit("user name="), m["role"])), F.lit("\n"))
    parts = F.transform("messages", lambda m: F.struct(head(m).alias("head"), F.concat(m["text"], F.lit(END)).alias("body"), (own(m) & m["new"]).alias("trained")))
    span = "array<struct<start:int,end:int>>"

    def add(done, part):
        start = done["length"] + F.length(part["head"])
        end = start + F.length(part["body"])
        here = F.array(F.struct(start.alias("start"), end.alias("end"))).cast(span)
        return F.struct((end + 1).alias("length"), F.when(part["trained"], F.concat(done["spans"], here)).otherwise(done["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("length"), F.array().cast(span).alias("spans"))
    return (views.withColumn("parts", parts)
            .select("conv_id", "segment", "speaker", "n_messages",
                    F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "\n").alias("text"),
                    F.aggregate("parts", nothing, add)["spans"].alias("spans")))
