"""Chat formatting that lets every participant of a dialogue be the assistant once.

A dialogue between several people holds training examples for each of them: the
same turns are rendered once per speaker, with that speaker as the assistant and
the others as users who keep their names. Only what the assistant says is to be
learned, so the mask moves along with the perspective.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNKNOWN = "unknown"


def render(turns: list[tuple[str | None, str | None]], assistant: str) -> tuple[str, list[int], list[int]]:
    """The dialogue as `assistant` sees it, and where the mask's spans start and end.

    `turns` are (speaker, text). Spans count code points and cover each of the
    assistant's texts with the mark that ends it. Marks inside a text are broken
    up by a space, so that no text can pose as a turn.
    """
    parts, starts, ends, length = [], [], [], 0
    for speaker, text in turns:
        speaker = speaker or UNKNOWN
        role = speaker if speaker == SYSTEM else "assistant" if speaker == assistant else f"user name={_plain(' '.join(speaker.split()))}"
        head, said = f"{START}{role}\n", _plain(text or "") + END
        if speaker == assistant:
            starts.append(length + len(head))
            ends.append(length + len(head) + len(said))
        parts += [head, said, "\n"]
        length += len(head) + len(said) + 1
    return "".join(parts), starts, ends


def _plain(text: str) -> str:
    return text.replace("<|", "< |")


def rotate_perspectives(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    part_turns: int | None = None,
) -> DataFrame:
    """Each dialogue once for every participant.

    Returns the key, part (from 0), assistant (the speaker who takes that role),
    text, and mask_starts and mask_ends, the spans to learn from. System turns
    set the scene for everyone and are nobody's perspective. Dialogues are
    rendered whole; with `part_turns`, those with more turn numbers have several
    parts, each with those who speak in it, and with all system turns before it.
    Turns come in the order of their numbers, missing numbers first, ties by
    speaker and text; rows that repeat each other count once. A missing speaker is
    `unknown`, a missing text is empty, and rows without a key form a dialogue of
    their own. Dialogues with nothing but system turns have no rows.
    """
    number = F.coalesce(F.col(turn).cast("long"), F.lit(0))
    part = F.lit(0) if part_turns is None else F.floor(number / part_turns)
    rows = turns.select(
        F.col(key).alias("key"),
        part.cast("long").alias("part"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.nullif(F.col(speaker), F.lit("")), F.lit(UNKNOWN)).alias("speaker"),
            F.coalesce(text, F.lit("")).alias("text"),
        ).alias("turn"),
    ).distinct()
    # Only long dialogues have later parts, so this adds few rows.
    later = rows.where("part > 0").select(F.col("key").alias("_key"), F.col("part").alias("_part")).distinct()
    scene = (
        rows.where(F.col("turn.speaker") == SYSTEM)
        .join(later, F.col("key").eqNullSafe(F.col("_key")) & (F.col("part") < F.col("_part")))
        .select("key", F.col("_part").alias("part"), "turn")
    )
    dialogues = rows.unionByName(scene).groupBy("key", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    kind = rows.schema["key"].dataType.simpleString()

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                said = [(t["speaker"], t["text"]) for t in batch.column(2)[row].as_py()]
                cast = sorted({speaker for speaker, _ in said} - {SYSTEM})
                if not cast:
                    continue
                texts, starts, ends = zip(*(render(said, one) for one in cast), strict=True)
                same = pa.array([row] * len(cast))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(same),
                        batch.column(1).take(same),
                        pa.array(cast, pa.string()),
                        pa.array(texts, pa.string()),
                        pa.array(starts, pa.list_(pa.int64())),
                        pa.array(ends, pa.list_(pa.int64())),
                    ],
                    names=["key", "part", "assistant", "text", "mask_starts", "mask_ends"],
                )

    return dialogues.mapInArrow(
        rotate,
        f"key {kind}, part long, assistant string, text string, mask_starts array<long>, mask_ends array<long>",
    ).withColumnRenamed("key", key)
