"""Normalize and pre-tokenize text according to a BPE tokenizer's configuration."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# The split pattern used by the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_OTHER_WHITE_SPACE = regex.compile(r"[^\S ]")
_SPACES = re.compile("  +")


def _build_byte_alphabet() -> str:
    """Map each byte to its own character if visible, otherwise to the next unused from U+0100."""
    byte_chars = map(chr, range(256))
    fallback_chars = map(chr, range(256, 512))
    return "".join(
        c if c.isprintable() and c != " " else next(fallback_chars) for c in byte_chars
    )


BYTE_ALPHABET = _build_byte_alphabet()
_TO_BYTES = str.maketrans(BYTE_ALPHABET, bytes(range(256)).decode("latin-1"))


def spelled_bytes(token: str) -> bytes:
    """Decode a token from ``BYTE_ALPHABET`` characters to raw bytes."""
    return token.translate(_TO_BYTES).encode("latin-1")


class PreTokenizer:
    """The normalizer and pre-tokenizer of a ``tokenizers`` config whose last step is ByteLevel.

    Both use Python string functions, which are several times faster than the library. Python and
    the library support different Unicode versions, so text containing a letter, mark or number
    added after Unicode 3.2 falls back to the library.
    """

    def __init__(self, config: dict) -> None:
        steps = _steps(config["normalizer"], "normalizers")
        self._normalizers = [_build_normalizer(step) for step in steps]
        steps = _steps(config["pre_tokenizer"], "pretokenizers")
        self._pattern = regex.compile(_get_split_pattern(steps))
        fallback_config = {
            name: config[name] for name in ("normalizer", "pre_tokenizer")
        }
        fallback_config["model"] = {"type": "BPE", "vocab": {}, "merges": []}
        self._library = Tokenizer.from_str(json.dumps(fallback_config))

    def split(self, text: str) -> list[str]:
        """Normalize the text and return its pre-tokenized pieces in order."""
        if not text.isascii() and any(map(_is_recent_unicode, set(text))):
            if self._normalizers:
                text = self._library.normalizer.normalize_str(text)
            pieces = self._library.pre_tokenizer.pre_tokenize_str(text)
            return [spelled_bytes(piece).decode() for piece, _ in pieces]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text)


def _is_recent_unicode(character: str) -> bool:
    return (
        character > "\u0220"
        and unicodedata.ucd_3_2_0.category(character) == "Cn"
        and unicodedata.category(character)[0] not in "PS"
    )


def _steps(step: dict | None, children_key: str) -> list[dict]:
    if step and step["type"] == "Sequence":
        return [
            leaf for child in step[children_key] for leaf in _steps(child, children_key)
        ]
    return [step] if step else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Lowercase each character independently, bypassing the final sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return lambda text: _SPACES.sub(" ", _OTHER_WHITE_SPACE.sub(" ", text))
    raise ValueError(f"Unsupported normalizer: {step}")


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
