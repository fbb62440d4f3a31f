"""A chat template that round-trips losslessly for any turn content.

    <s>[SYS]Be brief.[/SYS][INST]Rain?[/INST][ANS]No.</s>[ROLE]tool[TEXT]0 mm[/ROLE]

In turn text and role names, backslashes are doubled and control strings are escaped with a
backslash after their first character. This prevents content from injecting turn boundaries.
"""

import re
from collections.abc import Iterable

BEGIN = "<s>"
# Opening and closing markers for the standard roles, followed by the markers for custom roles.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
NAME_MARK = "[ROLE]"
TEXT_MARK = "[TEXT]"
CLOSE_MARK = "[/ROLE]"
CONTROL_STRINGS = (
    BEGIN,
    *(marker for markers in ROLE_MARKERS.values() for marker in markers),
    NAME_MARK,
    TEXT_MARK,
    CLOSE_MARK,
)

Turn = tuple[str, str]


class ChatTemplate:
    def __init__(self, extra_reserved: Iterable[str] = ()):
        """``extra_reserved`` lists additional strings to escape, such as special tokens."""
        control_pattern = "|".join(
            map(re.escape, sorted({*CONTROL_STRINGS, *extra_reserved}))
        )
        self._control = re.compile(f"({control_pattern})")
        self._unsafe = re.compile(rf"\\|(?={control_pattern}).", re.DOTALL)

    def escape(self, text: str) -> str:
        is_safe = "\\" not in text and not self._control.search(text)
        return text if is_safe else self._unsafe.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(
        self, turns: Iterable[Turn], begins: bool = True
    ) -> tuple[str, list[tuple]]:
        """Return the formatted turns and each turn's (start, end) text span, in code points."""
        parts, spans = [BEGIN if begins else ""], []
        offset = len(parts[0])
        for role, text in turns:
            custom_markers = f"{NAME_MARK}{self.escape(role)}{TEXT_MARK}", CLOSE_MARK
            opening, closing = ROLE_MARKERS.get(role, custom_markers)
            parts += opening, (escaped := self.escape(text)), closing
            start = offset + len(opening)
            spans.append((start, start + len(escaped)))
            offset = start + len(escaped) + len(closing)
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse the output of ``render`` back into the original turns."""
        role_by_marker = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
        _, *fields = self._control.split(formatted)
        turns = []
        for marker, text in zip(fields[::2], map(self.unescape, fields[1::2])):
            if marker == NAME_MARK:
                role_by_marker[TEXT_MARK] = text
            elif marker in role_by_marker:
                turns.append((role_by_marker[marker], text))
        return turns
