"""Recover who speaks in plain-text transcripts and render them as chat turns.

Transcripts mark their speakers in many ways, and forget to. A hidden Markov
model reads a transcript line by line: its states are the first and the further
lines of a turn of each role, and it sees each line's speaker marker, length,
closing question mark and whether a blank line comes before. Its rates are
counted from transcripts with known roles; the Viterbi path gives the roles of
a new one.

Defined results for odd input: a NULL, empty or blank transcript has no turns;
a turn without text keeps its role and an empty text; repeated rows are parsed
alike; without known transcripts every line counts as likely in every state,
and markers alone decide; an empty table gives an empty result. Other columns are carried along, but
columns named ``turns`` or ``chat`` give way to the results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

ROLES = ("system", "user", "assistant")
#: Words that name a speaker.
NAMES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "me", "prompter"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model", "gpt"),
}
_ROLE_OF = {name: role for role, names in NAMES.items() for name in names}
_MARKER = re.compile(
    r"^\s*(?:[#>*\[<|-]+\s*)?(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True)) + r")\s*"
    r"(?:\|>|\]|\*\*)?\s*(?::\s*(?:\*\*)?|(?<=[>\]*])|-\s|$)\s*", re.IGNORECASE)
#: Each feature of a line with the number of its values.
FEATURES = {"marker": len(ROLES) + 1, "length": 5, "question": 2, "after_blank": 2}


def line_features(lines: list[str]) -> np.ndarray:
    """One row of feature values per line."""
    out = np.zeros((len(lines), len(FEATURES)), np.int64)
    for k, line in enumerate(lines):
        marker = _MARKER.match(line)
        out[k] = (ROLES.index(_ROLE_OF[marker[1].lower()]) + 1 if marker else 0,
                  min(4, len(line).bit_length() // 2), line.rstrip().endswith("?"),
                  k == 0 or not lines[k - 1].strip())
    return out


@dataclass(frozen=True)
class SpeakerModel:
    """Log rates: of first states, of steps between states, and of each feature's values per state.

    State 2r is the first line of a turn of role r, state 2r + 1 a further line.
    """

    first: np.ndarray
    steps: np.ndarray
    seen: tuple[np.ndarray, ...]

    @staticmethod
    def from_counts(counts: dict[tuple[int, int, int], int]) -> SpeakerModel:
        """``counts`` by (table, row, column): table 0 holds the steps (row -1: the first state), then the features."""
        states = 2 * len(ROLES)
        steps = np.full((states + 1, states), 0.1)
        # A further line follows a line of its own turn only.
        for role in range(len(ROLES)):
            steps[:, 2 * role + 1] = 0
            steps[2 * role : 2 * role + 2, 2 * role + 1] = 0.1
        seen = [np.full((states, size), 0.1) for size in FEATURES.values()]
        # A marker of a role nearly always begins a turn of that role.
        for role in range(len(ROLES)):
            seen[0][2 * role, role + 1] = 5
        for (table, row, column), n in counts.items():
            (steps if table == 0 else seen[table - 1])[row, column] += n
        with np.errstate(divide="ignore"):
            steps, *seen = (np.log(t / t.sum(1, keepdims=True)) for t in (steps, *seen))
        return SpeakerModel(steps[-1], steps[:-1], tuple(seen))

    def path(self, features: np.ndarray) -> np.ndarray:
        """The most likely states of the lines (Viterbi)."""
        seen = sum(table[:, features[:, k]].T for k, table in enumerate(self.seen))
        back = np.zeros(seen.shape, np.int64)
        score = self.first + seen[0]
        for line in range(1, len(seen)):
            through = score[:, None] + self.steps
            back[line] = through.argmax(0)
            score = through.max(0) + seen[line]
        path = [int(score.argmax())]
        for line in range(len(seen) - 1, 0, -1):
            path.append(int(back[line, path[-1]]))
        return np.array(path[::-1])


def fit_speaker_model(known: DataFrame) -> SpeakerModel:
    """Count the model's rates from transcripts (``transcript``) with the state of each line (``states``).

    Only the counts reach the driver: a few hundred numbers, whatever the size of the input.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int, int], int] = {}
        for batch in batches:
            for transcript, states in zip(*(batch.column(n).to_pylist() for n in ("transcript", "states"))):
                before = -1
                for state, values in zip(states or (), line_features((transcript or "").split("\n"))):
                    for key in ((0, before, state), *((k + 1, state, int(v)) for k, v in enumerate(values))):
                        total[key] = total.get(key, 0) + 1
                    before = state
        keys = np.array(list(total), np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([*(pa.array(keys[:, k]) for k in range(3)), pa.array(list(total.values()), pa.int64())],
                                         names=["t", "r", "c", "n"])

    rows = (known.select("transcript", "states").mapInArrow(counted, "t long, r long, c long, n long")
            .groupBy("t", "r", "c").agg(F.sum("n").alias("n")).collect())
    return SpeakerModel.from_counts({(r["t"], r["r"], r["c"]): r["n"] for r in rows})


def parse(transcript: str | None, model: SpeakerModel) -> list[dict[str, str]]:
    """The turns of one transcript."""
    if not (transcript or "").strip():
        return []
    lines, turns = transcript.split("\n"), []
    for line, state in zip(lines, model.path(line_features(lines))):
        if state % 2 == 0 or not turns:
            turns.append({"role": ROLES[state // 2], "text": [_MARKER.sub("", line, count=1)]})
        else:
            turns[-1]["text"].append(line)
    return [{"role": turn["role"], "text": "\n".join(turn["text"]).strip()} for turn in turns]


def render(turns: list[dict[str, str]]) -> str:
    """The canonical chat format."""
    return "".join(f"<|{turn['role']}|>\n{turn['text']}\n<|end|>\n" for turn in turns)


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """The rows with ``turns`` (role and text of each) and ``chat``, the rendered transcript."""
    transcripts = transcripts.drop("turns", "chat")
    turn = StructType([StructField("role", StringType()), StructField("text", StringType())])
    schema = StructType([*transcripts.schema.fields, StructField("turns", ArrayType(turn)), StructField("chat", StringType())])
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [parse(text, model) for text in batch.column("transcript").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(turns, kind), pa.array([render(t) for t in turns], pa.string())],
                                             names=[*batch.schema.names, "turns", "chat"])

    return transcripts.mapInArrow(parsed, schema)
