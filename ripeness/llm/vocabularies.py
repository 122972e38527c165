"""Common interface to the tokenizer libraries: `tokenizers` for JSON definitions, sentencepiece for `.model` files.

Both encode without truncation, padding or added special tokens, and use their default handling of special strings.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

TokenizerDefinition = str | bytes

# Split pattern of tokenizers that keep contractions, letters, single digits and symbols, and drop all whitespace.
_SPACELESS_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# The symbol sentencepiece uses to represent a space.
_SPACE_MARKER = "▁"


def read_tokenizer_definition(tokenizer: str | os.PathLike) -> TokenizerDefinition:
    """Read a `.model` file as bytes, or any other file as JSON text. Bare file names resolve against `TOKENIZER_DIR`.

    The file is read on the driver and serialized with the tasks, so executors do not need a local copy.
    """
    path = Path(tokenizer)
    if len(path.parts) == 1:
        path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "."), path)
    return (
        path.read_bytes()
        if path.suffix == ".model"
        else path.read_text(encoding="utf-8")
    )


def load_vocabulary(
    definition: TokenizerDefinition,
) -> JsonVocabulary | SentencePieceVocabulary:
    return (
        SentencePieceVocabulary(definition)
        if isinstance(definition, bytes)
        else JsonVocabulary(definition)
    )


@dataclass(frozen=True)
class TokensWithOffsets:
    """A text's token ids, with lookups by token index.

    `start_of` returns the token's character offset. `opens_word` is true if it cannot merge with the previous token.
    """

    ids: list[int]
    start_of: Callable[[int], int]
    opens_word: Callable[[int], bool]


class JsonVocabulary:
    """Adapter for `tokenizers`, where words are pre-tokens.

    If `stays_within_words` is true, encoding a text is equivalent to concatenating the encodings of its words.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self.longest_special_string = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        self.stays_within_words = _encodes_words_independently(config)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def locate(self, text: str) -> TokensWithOffsets:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return TokensWithOffsets(
            encoding.ids,
            start_of=lambda idx: encoding.token_to_chars(idx)[0],
            opens_word=lambda idx: encoding.token_to_word(idx)
            != encoding.token_to_word(idx - 1),
        )


class SentencePieceVocabulary:
    """Adapter for sentencepiece, where a word starts at each run of spaces.

    If any piece spans such a boundary, the whole text is treated as one word. Words are never encoded separately,
    because the model may prepend a space to each text or strip leading and trailing spaces.
    """

    stays_within_words = False
    longest_special_string = 0

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        self.largest_id = len(pieces) - 1
        self._splits_at_spaces = not any(
            re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", piece) for piece in pieces
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def locate(self, text: str) -> TokensWithOffsets:
        encoding = self._processor.encode_as_offset_mapping(text)

        def is_word_start(idx: int) -> bool:
            prev_piece, piece = encoding["pieces"][idx - 1 : idx + 1]
            return (
                self._splits_at_spaces
                and piece.startswith(_SPACE_MARKER)
                and not prev_piece.endswith(_SPACE_MARKER)
            )

        return TokensWithOffsets(
            encoding["ids"], lambda idx: encoding["offsets"][idx][0], is_word_start
        )


def _encodes_words_independently(config: dict) -> bool:
    """Return whether every tokenizer step is known to process the two sides of a word boundary independently."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = config.get(component)
        return (
            []
            if step is None
            else step[sequence_key] if step["type"] == "Sequence" else [step]
        )

    def splits_words(step: dict) -> bool:
        if step["type"] == "Split":
            keeps_matches = step["invert"] and step["behavior"] == "Removed"
            return keeps_matches and step["pattern"] == {
                "Regex": _SPACELESS_WORD_PATTERN
            }
        if step["type"] == "ByteLevel":
            return step.get("use_regex", True)
        return step["type"] in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step["type"] in ("NFC", "NFD", "Lowercase") or step == _COLLAPSE_SPACES
            for step in normalizers
        )
        and any(map(splits_words, pre_tokenizers[:1]))
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and not config["model"].get("dropout")
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
