"""Parse raw chat transcripts into role-labeled turns and render them in a canonical format.

Speaker markers vary in style, may use personal names instead of roles, can be missing, and can also appear inside
messages, so lines cannot be classified in isolation. The parser uses a hidden Markov model with two states per role:
a line that starts a turn and a line that continues one. Each state emits a few independent line features, and
Viterbi decoding finds the most likely state sequence for the whole transcript.
"""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.corpus import sanitize_utf8, limit_arrow_batch_size

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Common speaker labels for each role.
ROLE_ALIASES = {
    "system": ("context", "developer", "sys", "system", "system prompt"),
    "user": (
        "client",
        "customer",
        "human",
        "instruction",
        "me",
        "prompt",
        "q",
        "question",
        "user",
        "visitor",
    ),
    "assistant": (
        "a",
        "agent",
        "ai",
        "answer",
        "assistant",
        "bot",
        "chatbot",
        "gpt",
        "model",
        "response",
        "support",
    ),
}
ROLES = tuple(ROLE_ALIASES)

_SPEAKER_NAME_PATTERN = r"([^\W\d][\w.'-]{0,19}(?: [\w.'-]{1,20})?)"
# An optional timestamp, followed by one regex alternative per marker style.
_TURN_MARKER_PATTERN = re.compile(
    r"(?:\[?\d{1,2}:\d{2}(?::\d{2})?\]? )?(?:"
    + "|".join(
        [
            rf"{re.escape(TURN_START)}{_SPEAKER_NAME_PATTERN}$",
            rf"#{{1,6}} ?{_SPEAKER_NAME_PATTERN}(?::|$)",
            rf"\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)",
            rf"\[{_SPEAKER_NAME_PATTERN}\](?!\():?",
            rf"<\|?{_SPEAKER_NAME_PATTERN}\|?>:?",
            rf"{_SPEAKER_NAME_PATTERN} ?[:：](?!//)",
        ]
    )
    + ") ?"
)

# Marker feature values: 0-2 are the roles, 3-4 are main speakers whose names are not role aliases, 5 is anyone else.
_FIRST_VOICE, _SECOND_VOICE, _STRANGER = 3, 4, 5
# Values 6-11 repeat those for markers inside a code block or not in the dominant style, and 12 means no marker.
_UNUSUAL, _UNMARKED = 6, 12
_ROLE_INDEX_BY_ALIAS = {
    name: role for role, names in enumerate(ROLE_ALIASES.values()) for name in names
}
_LENGTH_BOUNDS = (1, 40, 160, 640)

# State ``2 * role`` starts a turn and ``2 * role + 1`` continues it. The probability matrix has one row per state, plus
# a final row for the start of a transcript. Each row concatenates the distributions of: the next state; the marker;
# whether the line is spaced like marker lines; its length bucket; whether it ends in a question mark.
_NUM_STATES = 2 * len(ROLES)
_FEATURE_SIZES = (_NUM_STATES, _UNMARKED + 1, 2, len(_LENGTH_BOUNDS) + 1, 2)
_FEATURE_OFFSETS = np.cumsum((0, *_FEATURE_SIZES[:-1]))
_PRIOR_LINES = 1000


def _build_prior() -> np.ndarray:
    transition_probs = [
        [0.005, 0.6, 0.37, 0, 0.025, 0],
        [0.002, 0, 0.008, 0.6, 0.39, 0],
        [0.002, 0, 0.194, 0, 0.004, 0.8],
    ]
    start_speaker_probs = np.array(
        [
            [0.97, 1e-6, 1e-6, 1e-4, 1e-4, 0.001],
            [1e-6, 0.8, 1e-6, 0.16, 0.008, 0.002],
            [1e-6, 1e-6, 0.8, 0.008, 0.16, 0.002],
        ]
    )
    continuation_marker_probs = [*[1e-5] * 5, 0.02, *[0.002] * 5, 0.02, 0.95]
    rows = []
    for role, question_prob in enumerate((0.02, 0.3, 0.05)):
        start_marker_probs = [
            *start_speaker_probs[role],
            *start_speaker_probs[role] * 1e-4,
            0.03,
        ]
        content_probs = [0.2] * (len(_LENGTH_BOUNDS) + 1) + [
            1 - question_prob,
            question_prob,
        ]
        rows.append(
            [*transition_probs[role], *start_marker_probs, 0.98, 0.02, *content_probs]
        )
        rows.append(
            [
                *transition_probs[role],
                *continuation_marker_probs,
                0.3,
                0.7,
                *content_probs,
            ]
        )
    return np.array([*rows, [0.25, 0, 0.7, 0, 0.05, 0, *rows[0][_NUM_STATES:]]])


class _TurnMarker(NamedTuple):
    style: int
    name: str
    rest: str


@dataclass(frozen=True)
class TranscriptModel:
    """Hidden Markov model of chat transcripts. Defaults to a hand-set prior, which ``fit`` adapts to a corpus."""

    probabilities: np.ndarray = field(default_factory=_build_prior)

    def fit(
        self, transcripts: DataFrame, column: str = "transcript", iterations: int = 1
    ) -> "TranscriptModel":
        """Run unsupervised Viterbi training: decode every transcript and add the observed counts to the prior."""
        limit_arrow_batch_size(transcripts.sparkSession)
        model = self
        texts = transcripts.select(sanitize_utf8(column).alias("text"))
        for _ in range(iterations):
            partial_counts = texts.mapInArrow(model._count, "cell long, count double")
            totals = (
                partial_counts.groupBy("cell")
                .agg(F.sum("count").alias("count"))
                .toArrow()
            )
            counts = _PRIOR_LINES * self.probabilities
            counts.flat[totals["cell"].to_numpy()] += totals["count"].to_numpy()
            estimates = counts / np.repeat(
                np.add.reduceat(counts, _FEATURE_OFFSETS, axis=1),
                _FEATURE_SIZES,
                axis=1,
            )
            # Interpolate with the prior so decoding errors cannot drive a probability to zero, even on a large corpus.
            model = TranscriptModel(0.8 * estimates + 0.2 * self.probabilities)
        return model

    def format(self, transcripts: DataFrame, column: str = "transcript") -> DataFrame:
        """Add ``turns`` (role and text), canonical ``chat`` and ``assistant_spans`` columns for each transcript.

        Existing columns with these names are replaced. Each row is parsed independently and in full. Only markers
        and the blank lines around a turn are removed. A null or blank transcript yields no turns and an empty chat.
        """

        @F.arrow_udf("array<struct<role string, text string>>")
        def parse_turns(texts: pa.Array) -> pa.Array:
            turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
            return pa.array(map(self.turns, texts.to_pylist()), pa.list_(turn_type))

        limit_arrow_batch_size(transcripts.sparkSession)
        parsed = transcripts.withColumn("turns", parse_turns(sanitize_utf8(column)))
        turns = F.col("turns")
        return parsed.withColumns(
            {"chat": to_chatml(turns), "assistant_spans": assistant_spans(turns)}
        )

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        lines, markers, features = _extract_line_features(transcript)
        turns: list[tuple[str, list[str]]] = []
        for line, marker, state in zip(lines, markers, self._decode(features)):
            role, is_continuation = divmod(state, 2)
            if not is_continuation:
                turns.append((ROLES[role], []))
            turns[-1][1].append(marker.rest if marker and not is_continuation else line)
        return [
            (role, "\n".join(turn_lines).strip("\n").removesuffix(TURN_END))
            for role, turn_lines in turns
        ]

    def _decode(self, features: np.ndarray) -> list[int]:
        """Return the most likely state sequence, one state per line. Ties go to the lowest state index."""
        with np.errstate(divide="ignore"):
            log_probs = np.log(self.probabilities)
        emissions = log_probs.T[features, :_NUM_STATES].sum(axis=1)
        transitions = log_probs[:, :_NUM_STATES]
        scores = np.append(np.full(_NUM_STATES, -np.inf), 0)
        backpointers = []
        for emission in emissions:
            candidate_scores = scores[:, None] + transitions[: len(scores)]
            backpointers.append(candidate_scores.argmax(axis=0).tolist())
            scores = candidate_scores.max(axis=0) + emission
        states = [int(scores.argmax())]
        for previous_states in reversed(backpointers):
            states.append(previous_states[states[-1]])
        return states[-2::-1]

    def _count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(self.probabilities)
        for transcript in (
            text for batch in batches for text in batch["text"].to_pylist()
        ):
            _, _, features = _extract_line_features(transcript)
            path = np.array([_NUM_STATES, *self._decode(features)])
            np.add.at(counts, (path[:-1], path[1:]), 1)
            np.add.at(counts, (path[1:, None], features), 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )


def _extract_line_features(
    transcript: str,
) -> tuple[list[str], list[_TurnMarker | None], np.ndarray]:
    """Return the lines, their candidate markers, and their features as column indices into the probability matrix."""
    lines = re.split(r"\r?\n", transcript.strip("\r\n")) if transcript.strip() else []
    markers, is_fenced, in_code = [], [], False
    remaining_fences = transcript.count("```")
    for line in lines:
        match = _TURN_MARKER_PATTERN.match(line)
        markers.append(
            match
            and _TurnMarker(
                match.lastindex, match[match.lastindex].lower(), line[match.end() :]
            )
        )
        is_fenced.append(in_code and remaining_fences > 0)
        remaining_fences -= line.count("```")
        in_code ^= line.count("```") % 2 == 1

    # Infer the transcript's dominant marker style, its two main speakers, and whether blank lines separate turns.
    candidates = [
        (index, marker)
        for index, marker in enumerate(markers)
        if marker and not is_fenced[index]
    ]
    style_votes = Counter()
    for index, marker in candidates:
        style_votes[marker.style] += (
            4 if marker.name in _ROLE_INDEX_BY_ALIAS else 1
        ) + (12 if index == 0 else 0)
    main_style = max(style_votes, key=style_votes.get, default=None)
    name_counts = Counter(
        marker.name
        for _, marker in candidates
        if marker.style == main_style and _ROLE_INDEX_BY_ALIAS.get(marker.name) != 0
    )
    main_speakers = sorted(
        name_counts,
        key=lambda name: (name not in _ROLE_INDEX_BY_ALIAS, -name_counts[name]),
    )[:2]
    speaker_ids = (
        dict(
            zip(
                (name for name in name_counts if name in main_speakers),
                (_FIRST_VOICE, _SECOND_VOICE),
            )
        )
        | _ROLE_INDEX_BY_ALIAS
    )
    after_blank = [False, *(not line.strip() for line in lines)]
    marker_indices = [
        index
        for index, marker in candidates
        if marker.style == main_style and marker.name in speaker_ids
    ]
    marker_after_blank = [after_blank[index] for index in marker_indices if index]
    uses_blank_lines = 2 * sum(marker_after_blank) >= len(marker_after_blank)

    features = []
    for index, (line, marker) in enumerate(zip(lines, markers)):
        content = (marker.rest if marker else line).strip()
        is_typical = marker and marker.style == main_style and not is_fenced[index]
        marker_feature = (
            speaker_ids.get(marker.name, _STRANGER) + (0 if is_typical else _UNUSUAL)
            if marker
            else _UNMARKED
        )
        has_turn_spacing = index == 0 or (
            bool(line.strip()) and (after_blank[index] or not uses_blank_lines)
        )
        features.append(
            (
                marker_feature,
                not has_turn_spacing,
                bisect(_LENGTH_BOUNDS, len(content)),
                content.endswith("?"),
            )
        )
    return (
        lines,
        markers,
        np.array(features, np.int64).reshape(-1, len(_FEATURE_SIZES) - 1)
        + _FEATURE_OFFSETS[1:],
    )


def _render_turn_header(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START), F.coalesce(turn["role"], F.lit("user")), F.lit("\n")
    )


def _render_turn(turn: Column) -> Column:
    sanitized_text = F.regexp_replace(
        F.coalesce(turn["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>"
    )
    return F.concat(_render_turn_header(turn), sanitized_text, F.lit(f"{TURN_END}\n"))


def to_chatml(turns: Column) -> Column:
    """Render turns as ChatML. Pipes are stripped from delimiters inside message text to prevent turn injection."""
    return F.array_join(F.transform(turns, _render_turn), "")


def assistant_spans(turns: Column) -> Column:
    """Return the ChatML character spans to train on: ``start`` and ``end`` of each reply, including its end marker."""

    def prefix_sum_step(sums: Column, bit: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), bit)
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def to_span(turn: Column, end: Column) -> Column:
        start = end - F.length(_render_turn(turn)) + F.length(_render_turn_header(turn))
        return F.when(
            turn["role"] == "assistant",
            F.struct(start.alias("start"), (end - 1).alias("end")),
        )

    # Compute prefix sums by recursive doubling, since appending to an array once per turn would copy it every time.
    lengths = F.transform(turns, lambda turn: F.length(_render_turn(turn)))
    ends = F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(F.size(turns))) - 1),
        lengths,
        prefix_sum_step,
    )
    return F.array_compact(F.zip_with(turns, ends, to_span))
