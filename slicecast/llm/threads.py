"""Rebuild conversations from messages that quote one another.

A message quotes the one it answers, which may quote its own predecessor one
level deeper. The passages of each quote level are normalised and hashed. A
reply is joined to the latest earlier message whose own text and quotes look
like its first and second quote level; failing that, whose own text does, or one
paragraph of it. Where the message answered is blank or missing, the next deeper
level that names a message takes its place. Conversations are the connected replies, in order of time and
without the quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicecast.llm.components import components
from slicecast.llm.tables import written

_QUOTE = re.compile(r"^[ \t]*((?:>[ \t]?)+)")
# The line that announces a quote, as mail programs write it in four languages.
_ANNOUNCES = re.compile(r"^(?:On|Am|Le|El)\b.*\b(?:wrote|schrieb.*|a écrit|escribió) ?:\s*$")

_PARSED = "message_id long, own_text string, keys array<long>, quoted array<long>"


def _key(*passages: str) -> int | None:
    """Hash of passages without regard to case and white space; None if the first is blank."""
    plain = [" ".join(p.casefold().split()) for p in passages]
    return xxhash.xxh3_64_intdigest("\x00".join(plain)) - (1 << 63) if plain[0] else None


def parse_quotes(text: str) -> tuple[str, list[int | None], list[int | None]]:
    """A message's own text, the keys by which it can be quoted, and the keys of what it quotes.

    Both lists hold a key for the passage with its quotes, one for the passage
    alone and one for each of its paragraphs; the second does so for every quote
    level, the outermost first.
    """
    levels: dict[int, list[str]] = {}
    lines = text.splitlines()
    depths = [m[1].count(">") if (m := _QUOTE.match(line)) else 0 for line in lines]
    for i, (line, depth) in enumerate(zip(lines, depths, strict=True)):
        body = _QUOTE.sub("", line)
        deeper = next((d for d, rest in zip(depths[i + 1:i + 3], lines[i + 1:i + 3], strict=True) if rest.strip(" >\t")), 0)
        if not (deeper > depth and _ANNOUNCES.match(body)):
            levels.setdefault(depth, []).append(body)
    passages = {depth: "\n".join(body).strip() for depth, body in levels.items()}

    def keys(depth: int) -> list[int | None]:
        passage, quotes = passages.get(depth, ""), passages.get(depth + 1, "")
        paragraphs = [p for p in re.split(r"\n\s*\n", passage) if p.strip()]
        return [_key(passage, quotes), _key(passage), *(_key(p, "paragraph") for p in paragraphs)]
    return passages.get(0, ""), keys(0), [key for depth in sorted(passages) if depth for key in keys(depth)]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed = [parse_quotes(t.as_py() or "") for t in batch.column("text")]
        own, keys, quoted = zip(*parsed, strict=True) if parsed else ([], [], [])
        yield pa.RecordBatch.from_arrays([batch.column("message_id"), pa.array(own, pa.string()), pa.array(keys, pa.list_(pa.int64())), pa.array(quoted, pa.list_(pa.int64()))],
                                         names=["message_id", "own_text", "keys", "quoted"])


def _latest_before(asks: DataFrame, offers: DataFrame) -> DataFrame:
    """Join every ask (key, at) to the latest offer of its key before it, a day of a key at a time.

    However often a passage is quoted, no task holds more than one day of it.
    """
    at = F.struct("sent_at", "message_id")
    rows = asks.select("key", "order", at.alias("at"), F.lit(None).cast("struct<sent_at:timestamp,message_id:bigint>").alias("offer")).unionByName(
        offers.select("key", F.lit(None).cast("int").alias("order"), at.alias("at"), at.alias("offer"))).withColumn("day", F.to_date("at.sent_at"))
    rows = written(rows, "threads")
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("key", "day").agg(F.max("offer").alias("newest")).select("key", "day", F.max("newest").over(earlier).alias("carried"))
    same_day = Window.partitionBy("key", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = rows.withColumn("found", F.max(F.when(F.col("order").isNull(), F.col("offer"))).over(same_day.rowsBetween(Window.unboundedPreceding, -1)))
    return (seen.where("order is not null").join(days, ["key", "day"])
            .select(F.col("at.message_id").alias("message_id"), "order", F.coalesce("found", "carried").alias("found"))
            .where(F.col("found").isNotNull() & (F.col("found.message_id") != F.col("message_id"))))


def build_conversations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (message_id, sent_at, author, text).

    Returns a row per message: conversation_id (its smallest message_id), turn
    (from 0, by time), message_id, reply_to (null for a first message), author
    and text without quotes. Of repeated message_ids one row is used; rows
    without an id or a time are left out. A null text is an empty message.
    """
    messages = messages.select(F.col("message_id").cast("long").alias("message_id"), F.col("sent_at").cast("timestamp").alias("sent_at"), "author", "text")
    messages = messages.where("message_id is not null and sent_at is not null").dropDuplicates(["message_id"])
    parsed = written(messages.drop("sent_at", "author").mapInArrow(_parse, _PARSED).join(messages.drop("text"), "message_id"), "threads")
    asks = parsed.select("message_id", "sent_at", F.posexplode("quoted").alias("order", "key")).where("key is not null")
    offers = parsed.select("message_id", "sent_at", F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
    replies = written(_latest_before(asks, offers).groupBy("message_id").agg(F.min(F.struct("order", F.col("found.message_id").alias("reply_to"))).alias("best"))
                      .select("message_id", "best.reply_to"), "threads")
    groups = components(replies.select(F.col("message_id").alias("a"), F.col("reply_to").alias("b"))).toDF("message_id", "conversation_id")
    placed = (parsed.join(replies, "message_id", "left").join(groups, "message_id", "left")
              .withColumn("conversation_id", F.coalesce("conversation_id", "message_id")))
    turn = F.row_number().over(Window.partitionBy("conversation_id").orderBy("sent_at", "message_id")) - 1
    return placed.select("conversation_id", turn.alias("turn"), "message_id", "reply_to", "author", F.col("own_text").alias("text"))
