r"""Chat template for rendering and parsing conversation turns.

    [SYS] Be brief.[/SYS]
    [INST] Hello?[/INST]
    <s> Hello.</s>
    [ROLE]tool[SAYS] 42[/ROLE]

Markers in message text and roles are escaped with a backslash after the first character, as in
``<\/s>``, and literal backslashes are doubled. Escaping is reversible and prevents message content
from opening or closing a turn.
"""

import re

ASSISTANT, SYSTEM = "assistant", "system"

_MARKERS_BY_ROLE = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
_ROLE = "[ROLE]"
_SAYS = "[SAYS]"
_END_ROLE = "[/ROLE]"
MARKERS = (
    *(marker for pair in _MARKERS_BY_ROLE.values() for marker in pair),
    _ROLE,
    _SAYS,
    _END_ROLE,
)

_ROLE_BY_OPENING_MARKER = {
    opening: role for role, (opening, _) in _MARKERS_BY_ROLE.items()
}
_MARKER_PATTERN = re.compile("(" + "|".join(map(re.escape, MARKERS)) + ")")
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Escape template markers and backslashes in ``text``."""
    return _MARKER_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse ``escape`` to restore the original text."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as (prefix, escaped text, suffix)."""
    opening, closing = _MARKERS_BY_ROLE.get(role) or (
        _ROLE + escape(role) + _SAYS,
        _END_ROLE,
    )
    return f"{opening} ", escape(text), f"{closing}\n"


def parse(rendered: str) -> list[tuple[str, str]]:
    """Parse concatenated rendered turns into (role, text) pairs."""
    parts, turns = _MARKER_PATTERN.split(rendered), []
    for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2]):
        if marker in _ROLE_BY_OPENING_MARKER or marker == _SAYS:
            turns.append(
                (
                    _ROLE_BY_OPENING_MARKER.get(marker) or unescape(before),
                    unescape(after[1:]),
                )
            )
    return turns
