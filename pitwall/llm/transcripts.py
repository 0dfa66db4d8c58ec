"""Recover who says what in plain transcripts, and write them in one chat format.

Speakers are marked in many ways ("User:", "Q.", "### Assistant", "Anna:") or
not at all. A hidden Markov model has the speakers as states, each either
beginning a turn or going on, and sees of every line only its features: the kind
of marker, a blank line before, a question mark at its end and its length. Its
probabilities are counted over lines whose speakers are known. Viterbi's
algorithm then finds the likeliest speakers of a whole transcript.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Words that mark a speaker, by role.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "prompt"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model"),
}
MARKED = re.compile(r"^\s*(?:#+\s*|\*\*|<\|?|\[)?([^\W\d_]+(?: [^\W\d_]+)?)(?:\*\*|\|?>|\])?\s*(?::|\.(?=\s)|$|(?<=[>\]]))\s*")
KINDS = (*ROLES, "name", "none")
#: Kind of marker, blank line before, question mark at the end, longer than LONG.
FEATURES = len(KINDS) * 8
LONG = 120
#: States 0 to 2 begin a turn of that role, 3 to 5 go on with it.
STATES = 2 * len(ROLES)


class Line(NamedTuple):
    """A line's features as one number, its text without the marker, and the whole line."""

    feature: int
    text: str
    whole: str


def read_lines(text: str) -> list[Line]:
    """The lines of a transcript that hold more than white space."""
    lines, blank = [], False
    role_of = {word: role for role, words in MARKERS.items() for word in words}
    for line in text.split("\n"):
        if not line.strip():
            blank = True
            continue
        found = MARKED.match(line)
        kind, rest = "none", line
        if found:
            role = role_of.get(found[1].lower())
            if role or found[0].rstrip().endswith(":"):
                kind, rest = role or "name", line[found.end() :]
        feature = KINDS.index(kind) * 8 + blank * 4 + line.rstrip().endswith("?") * 2 + (len(line) > LONG)
        lines.append(Line(feature, rest, line))
        blank = False
    return lines


class SpeakerModel(NamedTuple):
    """Logarithms of first-state, transition and feature probabilities."""

    first: np.ndarray
    step: np.ndarray
    seen: np.ndarray

    def speakers(self, features: list[int]) -> list[int]:
        """The likeliest states behind a sequence of features; ties go to the smaller state."""
        score = self.first + self.seen[:, features[0]]
        back = np.zeros((len(features), STATES), np.int8)
        for i, feature in enumerate(features[1:], 1):
            ways = score[:, None] + self.step
            back[i] = ways.argmax(axis=0)
            score = ways.max(axis=0) + self.seen[:, feature]
        state = int(score.argmax())
        states = [state]
        for i in range(len(features) - 1, 0, -1):
            state = int(back[i][state])
            states.append(state)
        return states[::-1]


def _line_features(column: pa.Array) -> pa.Array:
    return pa.array([[x.feature for x in read_lines(t or "")] for t in column.to_pylist()], pa.list_(pa.int32()))


def fit_speakers(known: DataFrame) -> SpeakerModel:
    """Count a model over transcripts (text) with the speaker of each line that isn't blank (speakers).

    ``speakers`` holds one state per such line: the place of its role in ROLES
    if it begins a turn, that plus three if it goes on, and NULL if its speaker
    isn't known; such lines are not counted. Transcripts of which the numbers
    differ are ignored. Every event counts half once more than seen.
    """
    lines = F.arrow_udf(_line_features, "array<int>")("text")
    rows = known.select("speakers", lines.alias("features")).where("size(speakers) = size(features)")
    rows = rows.select(F.posexplode(F.arrays_zip("speakers", "features", F.concat(F.array(F.lit(-1)), "speakers").alias("before"))).alias("at", "line"))
    counts = rows.where("line.speakers is not null").groupBy("line.before", "line.speakers", "line.features").count().collect()
    first, step, seen = np.full(STATES, 0.5), np.full((STATES, STATES), 0.5), np.full((STATES, FEATURES), 0.5)
    for before, state, feature, n in counts:
        seen[state, feature] += n
        if before is None:
            continue
        if before < 0:
            first[state] += n
        else:
            step[before, state] += n
    roles = len(ROLES)
    first[roles:] = 1e-9
    for state in range(STATES):  # only the speaker of a line can go on after it
        step[state, [s for s in range(roles, STATES) if s % roles != state % roles]] = 1e-9
    share = lambda n: np.log(n / n.sum(axis=-1, keepdims=True))
    return SpeakerModel(share(first), share(step), share(seen))


def parse_turns(text: Column, model: SpeakerModel) -> Column:
    """The turns of a transcript as an array of (role, text); empty for NULL and blank texts.

    A speaker's marker is left out only where it begins a turn.
    """

    def parse(column: pa.Array) -> pa.Array:
        out = []
        for transcript in column.to_pylist():
            lines = read_lines(transcript or "")
            turns: list[dict] = []
            for line, state in zip(lines, model.speakers([x.feature for x in lines]) if lines else []):
                if state < len(ROLES) or not turns:
                    turns.append({"role": ROLES[state % len(ROLES)], "text": line.text})
                else:  # what looks like a marker inside a turn is text
                    turns[-1]["text"] += "\n" + line.whole
            out.append(turns)
        return pa.array(out, pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})))

    return F.arrow_udf(parse, "array<struct<role: string, text: string>>")(text)


def render_chat(turns: Column) -> Column:
    """Turns in one format: each a line with the role in brackets, its text and an end mark."""
    one = lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), F.trim(t["text"]), F.lit("\n<|end|>"))
    return F.array_join(F.transform(turns, one), "\n")


def format_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """``transcripts`` with columns turns and chat added; columns by these names are replaced.

    Blank lines are not kept. A transcript without any other has no turns and an
    empty chat. Repeated rows get equal results. Needs a column text.
    """
    parsed = transcripts.drop("turns", "chat").withColumn("turns", parse_turns(F.col("text"), model))
    return parsed.withColumn("chat", render_chat(F.col("turns")))
