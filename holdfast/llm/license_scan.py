"""License detection using templates with optional and replaceable regions.

The markup follows SPDX license templates, but measures lengths in words:

* ``<<beginOptional>> ... <<endOptional>>`` may be omitted as a whole, and may be nested.
* ``<<var;name="holder";match=".{1,12}">>`` matches any 1 to 12 words.
* ``<<var;name="verb";match="is|has been">>`` matches one of the alternatives.

All other text is required and must match word for word, ignoring case, punctuation and line
breaks. Each template is compiled into a word-level nondeterministic finite automaton (NFA), which
runs only from positions that match one of its two-word prefixes.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_sort,
    greatest,
    lit,
    when,
)

from holdfast.llm.arrays import find_range_indices
from holdfast.llm.license_templates import CONFIDENCE, TEMPLATES, Template
from holdfast.llm.tables import with_struct_fields
from holdfast.llm.tasks import Texts, map_texts, struct_array
from holdfast.llm.words import Words

# Every ASCII character that is neither a letter nor a digit.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The id of out-of-vocabulary words. As an edge label, it matches any word.
_WILDCARD = 0

_WORD_PATTERN = re.compile(b"[^" + re.escape(SEPARATORS) + b"]+")
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_SCAN_RESULT_SCHEMA = (
    "struct<n_words: long,"
    " matches: array<struct<label: string, kind: string, first_word: long, n_words: long>>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan each full ``text`` and add ``n_words``, ``matches``, ``labels`` and ``score``.

    Each match holds its template's label and kind and a zero-based word range. Matches of different
    templates may overlap. If matches of one template end at the same word, only the longest is
    reported. Labels are distinct and sorted. The score is the highest confidence among the matched
    kinds, or 0 if nothing matches.

    Null text is treated as empty, with no words or matches. All rows are preserved, including
    duplicates, and existing columns with the same names are replaced. No shuffle is required.
    """
    if unknown := {template.kind for template in templates} - CONFIDENCE.keys():
        raise ValueError(f"unknown kinds of template: {sorted(unknown)}")
    scanner = docs.sparkSession.sparkContext.broadcast(LicenseScanner(templates))
    scan_result = map_texts(
        "text", lambda texts: scanner.value.scan(texts), _SCAN_RESULT_SCHEMA
    )
    scanned = with_struct_fields(docs, scan_result)
    scores = [
        when(array_contains("matches.kind", kind), x) for kind, x in CONFIDENCE.items()
    ]
    labels = array_sort(array_distinct("matches.label"))
    return scanned.withColumns({"labels": labels, "score": greatest(lit(0.0), *scores)})


class TemplateAutomaton:
    """A template's NFA, with word transitions (``_edges``) and epsilon transitions (``_skips``)."""

    def __init__(self, markup: str, vocabulary: dict[bytes, int]):
        self._vocabulary = vocabulary
        self._edges: list[dict[int, int]] = []
        self._skips: list[list[int]] = []
        state, open_regions = self._new_state(), []
        for part in re.split(r"(<<.*?>>)", markup, flags=re.DOTALL):
            if part == "<<beginOptional>>":
                open_regions.append(state)
                state = self._join([state])
            elif part == "<<endOptional>>" and open_regions:
                state = self._join([open_regions.pop(), state])
            elif variable := re.fullmatch(
                r'<<var;.*match="([^"]*)">>', part, re.DOTALL
            ):
                state = self._replaceable(state, variable[1])
            elif part.startswith("<<"):
                raise ValueError(f"unexpected markup {part}")
            else:
                state = self._wording(state, part)
        if open_regions:
            raise ValueError("an optional region is not closed")
        self._start = self._closure([0])
        self._final = state

    def openings(self) -> Iterator[tuple[int, int]]:
        """Yield every two-word prefix that a match can start with."""
        for first in self._expected(self._start):
            states = self._step(self._start, first)
            if first == _WILDCARD or self._final in self._start | states:
                raise ValueError(
                    "a template starts with fixed wording and has two words or more"
                )
            yield from ((first, second) for second in self._expected(states))

    def longest_match(self, words: Iterable[int]) -> int:
        """Return the length of the longest accepted prefix of ``words``, or 0 if there is none."""
        states, longest = self._start, 0
        for length, word in enumerate(words, 1):
            if not (states := self._step(states, word)):
                break
            if self._final in states:
                longest = length
        return longest

    def _expected(self, states: set[int]) -> set[int]:
        return {word for state in states for word in self._edges[state]}

    def _step(self, states: set[int], word: int) -> set[int]:
        edge_maps = [self._edges[state] for state in states]
        return self._closure(
            [
                edges[key]
                for edges in edge_maps
                for key in (word, _WILDCARD)
                if key in edges
            ]
        )

    def _closure(self, stack: list[int]) -> set[int]:
        visited = set()
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack.extend(self._skips[state])
        return visited

    def _replaceable(self, state: int, pattern: str) -> int:
        if bounds := re.fullmatch(r"\.\{(\d+),(\d+)\}", pattern):
            chain = [state]
            for _ in range(int(bounds[2])):
                chain.append(self._read(chain[-1], _WILDCARD))
            return self._join(chain[int(bounds[1]) :])
        return self._join(
            [self._wording(self._join([state]), text) for text in pattern.split("|")]
        )

    def _wording(self, state: int, text: str) -> int:
        for word in _WORD_PATTERN.findall(text.encode().lower()):
            state = self._read(
                state, self._vocabulary.setdefault(word, len(self._vocabulary))
            )
        return state

    def _read(self, state: int, word: int) -> int:
        self._edges[state][word] = target = self._new_state()
        return target

    def _join(self, states: list[int]) -> int:
        target = self._new_state()
        for state in states:
            self._skips[state].append(target)
        return target

    def _new_state(self) -> int:
        self._edges.append({})
        self._skips.append([])
        return len(self._edges) - 1


class LicenseScanner:
    """Matches texts against template automata indexed by their two-word prefixes."""

    def __init__(self, templates: Sequence[Template]):
        vocabulary = {b"": _WILDCARD}
        self._by_opening = defaultdict(list)
        for template in templates:
            automaton = TemplateAutomaton(template.markup, vocabulary)
            for prefix in automaton.openings():
                self._by_opening[prefix].append((template, automaton))
        self._vocabulary = pa.array(list(vocabulary), pa.large_binary())

    def scan(self, texts: Texts) -> pa.StructArray:
        words = Words(texts, SEPARATORS, lower=True)
        word_ids = (
            pc.index_in(words.values, self._vocabulary).fill_null(_WILDCARD).to_numpy()
        )
        starts = self._possible_starts(word_ids)
        matches_by_text = [{} for _ in range(len(texts))]
        for start, text_idx in zip(
            starts.tolist(), find_range_indices(words.offsets, starts), strict=True
        ):
            remaining = memoryview(word_ids[start : words.offsets[text_idx + 1]])
            for second in dict.fromkeys([*remaining[1:2], _WILDCARD]):
                for template, automaton in self._by_opening.get(
                    (remaining[0], second), ()
                ):
                    if length := automaton.longest_match(remaining):
                        match = (
                            template.label,
                            template.kind,
                            start - words.offsets[text_idx],
                            length,
                        )
                        matches_by_text[text_idx].setdefault(
                            (template, start + length), match
                        )
        matches = pa.array(
            [list(found.values()) for found in matches_by_text], pa.list_(_MATCH_TYPE)
        )
        return struct_array(n_words=np.diff(words.offsets), matches=matches)

    def _possible_starts(self, word_ids: np.ndarray) -> np.ndarray:
        prefixes = [first << 32 | second for first, second in self._by_opening]
        starts = np.flatnonzero(word_ids[:-1])
        first = word_ids[starts].astype(np.int64) << 32
        return starts[
            np.isin(first, prefixes) | np.isin(first | word_ids[starts + 1], prefixes)
        ]
