"""Synthetic text samples for the tests."""

import random
import re
import string

# Names that collide with the operators' output or intermediate columns.
CLASHING_COLUMNS = (
    *(
        "score",
        "guess",
        "count",
        "word",
        "bits",
        "part",
        "row",
        "rank",
        "place",
        "position",
    ),
    *(
        "version",
        "tokens",
        "kept",
        "copy_id",
        "dropped_id",
        "item_id",
        "toxic",
        "partition",
        "old",
    ),
)

_SYLLABLES = "ka ri mo sen tal ve lu dor pi ash en ot ur ble chi wan".split()
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with new, unique ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Lowercase A-Z and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "ONE",
    "123 456 !!!",
    "Ünï ÜNÏ çödé text  é 日本語のテキスト 🙂🙂 \x00 \x1f\x85 ΟΔΟΣ",
    "it's  <|endoftext|> a<|endoftext|>.b <|startoftext|>\n\n\nI'LL go...\r\n  x ",
    "same " * 500,
    "x" * 5000,
    generate_text(99, 30_000).replace("ot ", "ot.\n"),
]

# Ids for the edge-case texts plus three extra rows: one duplicate and two with null ids.
EDGE_CASE_IDS = [*range(len(EDGE_CASE_TEXTS)), 3, None, None]
EDGE_CASE_ROWS = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[3], "no id", "no id"]
