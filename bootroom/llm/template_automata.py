"""Compile templates with optional and replaceable regions into a single word-level automaton.

The markup follows SPDX license templates, but operates on words:

- ``<<beginOptional>> ... <<endOptional>>`` may be omitted as a whole, and may be nested.
- ``<<var;name=holder;min=1;max=8;match=[a-z]+>>`` matches ``min`` to ``max`` words (both default
  to 1), each of which must match the pattern if one is given.

All other text is required. Case, punctuation and whitespace are ignored: A-Z is lowercased, and a
word is a run of ASCII letters, digits and non-ASCII characters.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from bootroom.llm.words import make_translation_table

PUNCTUATION_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass
class _State:
    """An NFA state: its word, pattern and epsilon (``skips``) transitions, and the template it accepts, if any."""

    on_word: dict[bytes, list[int]] = field(default_factory=dict)
    on_pattern: list[tuple[re.Pattern, int]] = field(default_factory=list)
    skips: set[int] = field(default_factory=set)
    accepts: int | None = None


class Automaton:
    """An acyclic nondeterministic finite automaton (NFA) that matches word sequences against multiple templates."""

    def __init__(self, templates: Sequence[str]):
        self._states = [_State()]
        for template_id, markup in enumerate(templates):
            self._states[self._compile(markup)].accepts = template_id
        for state in reversed(self._states):
            state.skips = state.skips.union(
                *(self._states[target].skips for target in state.skips)
            )
        start_states = [self._states[state_id] for state_id in self._states[0].skips]
        if any(state.on_pattern or state.accepts is not None for state in start_states):
            raise ValueError(
                "Every way through a template must begin with fixed wording"
            )
        for state in start_states:
            for word, targets in state.on_word.items():
                self._states[0].on_word.setdefault(word, []).extend(targets)

    def _new_state(self) -> int:
        self._states.append(_State())
        return len(self._states) - 1

    def _compile(self, markup: str) -> int:
        """Add a template's states and return the id of its final state."""
        current, open_regions = self._skip_from(0), []
        for literal_text, tag in re.findall(r"(?s)(.*?)(?:<<(.*?)>>|\Z)", markup):
            for word in literal_text.encode().translate(PUNCTUATION_TABLE).split():
                source = self._states[current]
                current = self._new_state()
                source.on_word[word] = [current]
            if tag == "beginOptional":
                open_regions.append(current)
                current = self._skip_from(current)
            elif tag == "endOptional" and open_regions:
                current = self._skip_from(current, open_regions.pop())
            elif tag.startswith("var;"):
                current = self._replaceable(
                    current,
                    dict(setting.split("=", 1) for setting in tag.split(";")[1:]),
                )
            elif tag:
                raise ValueError(f"Unexpected tag <<{tag}>>")
        if open_regions:
            raise ValueError("An optional region is not closed")
        return current

    def _skip_from(self, *sources: int) -> int:
        target = self._new_state()
        for source in sources:
            self._states[source].skips.add(target)
        return target

    def _replaceable(self, source: int, settings: dict[str, str]) -> int:
        pattern = re.compile(settings.get("match", ".+").encode())
        chain = [source]
        for _ in range(int(settings.get("max", 1))):
            chain.append(self._new_state())
            self._states[chain[-2]].on_pattern.append((pattern, chain[-1]))
        return self._skip_from(*chain[int(settings.get("min", 1)) :])

    def _step(self, active: Sequence[_State], word: bytes) -> list[_State]:
        reached = {target for state in active for target in state.on_word.get(word, ())}
        reached.update(
            target
            for state in active
            for pattern, target in state.on_pattern
            if pattern.fullmatch(word)
        )
        return [
            self._states[state_id]
            for state_id in reached.union(
                *(self._states[target].skips for target in reached)
            )
        ]

    def openings(self) -> Iterator[tuple[bytes, bytes | None]]:
        """Yield the first two words of all accepted sequences; the second is None if it is variable or optional."""
        for first in self._states[0].on_word:
            for state in self._step(self._states[:1], first):
                yield from ((first, second) for second in state.on_word)
                if state.on_pattern or state.accepts is not None:
                    yield first, None

    def longest_matches(self, words: Iterator[bytes]) -> dict[int, int]:
        """Return the longest match length for each template that accepts a prefix of ``words``."""
        lengths, active = {}, self._states[:1]
        for length, word in enumerate(words, 1):
            active = self._step(active, word)
            if not active:
                break
            lengths.update(
                (state.accepts, length) for state in active if state.accepts is not None
            )
        return lengths
