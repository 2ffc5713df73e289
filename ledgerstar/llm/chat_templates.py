"""Chat template rendering, escaping and template-agnostic detection of turn offsets."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


class TurnSpan(NamedTuple):
    """End-exclusive code point offsets of a rendered turn, with and without its markers."""

    start: int | None
    end: int | None
    text_start: int | None
    text_end: int | None


@dataclass(frozen=True)
class ChatTemplate:
    """A function that renders turns as text, and its control strings (at least two characters each)."""

    render: Callable[[Sequence[Turn]], str]
    control_strings: tuple[str, ...]

    def escape(self, text: str) -> str:
        """Double every backslash, and insert one after the first character of every control string."""
        text = text.replace("\\", "\\\\")
        for control in self.control_strings:
            while control in text:
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


def _render_tagged_turns(turns: Sequence[Turn]) -> str:
    return "".join(f"<s><|{role}|>\n{text}</s>\n" for role, text in turns)


# Accepts any roles in any order. The instruction markers are escaped too, since many tokenizers reserve them.
TAGGED_TEMPLATE = ChatTemplate(
    _render_tagged_turns, ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")
)


def parse_tagged_turns(formatted: str) -> list[Turn]:
    """Parse text rendered by ``TAGGED_TEMPLATE`` back into unescaped turns."""
    matches = re.findall(r"(?s)<s><\|(.*?)\|>\n(.*?)</s>\n", formatted)
    return [
        Turn(TAGGED_TEMPLATE.unescape(role), TAGGED_TEMPLATE.unescape(text))
        for role, text in matches
    ]


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left.startswith(right[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _find_text_span(
    template: ChatTemplate, turns: Sequence[Turn], index: int, output: str
) -> tuple[int | None, int | None]:
    """Locate a turn's text in ``output`` by rendering it with two different placeholders and diffing the results."""
    with_x, with_y = (
        template.render(
            [*turns[:index], Turn(turns[index].role, x), *turns[index + 1 :]]
        )
        for x in "xy"
    )
    prefix_len = _common_prefix_length(with_x, with_y)
    suffix_len = _common_prefix_length(with_x[::-1], with_y[::-1])
    aligned = output.startswith(with_x[:prefix_len]) and output.endswith(
        with_x[len(with_x) - suffix_len :], prefix_len
    )
    return (
        (prefix_len, len(output) - suffix_len)
        if with_x != with_y and aligned
        else (None, None)
    )


def locate_turns(
    template: ChatTemplate, turns: Sequence[Turn]
) -> tuple[str, list[TurnSpan], bool]:
    """Return the rendered conversation, the span of each turn, and whether the template rewrites earlier turns.

    Turns are rendered incrementally, and each turn spans the text appended to the previous output.
    If the previous output is not a prefix of the new one, the template has rewritten earlier turns.
    In that case turn boundaries are ``None`` and only the text spans are located, in the final output.
    Text that the template omits has no span.
    """
    output, boundaries, text_spans = "", [0], []
    for count in range(1, len(turns) + 1):
        previous, output = output, template.render(turns[:count])
        if not output.startswith(previous):
            output = template.render(turns)
            text_spans = [
                _find_text_span(template, turns, index, output)
                for index in range(len(turns))
            ]
            return (
                output,
                [TurnSpan(None, None, *text_span) for text_span in text_spans],
                True,
            )
        boundaries.append(len(output))
        text_spans.append(_find_text_span(template, turns[:count], count - 1, output))
    return (
        output,
        [
            TurnSpan(*span, *text_span)
            for span, text_span in zip(pairwise(boundaries), text_spans)
        ],
        False,
    )
