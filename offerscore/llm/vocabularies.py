"""Tokenizer adapters that provide token counts and safe boundaries for splicing text.

At a safe boundary, the tokenization of each side is independent of the text on the other side.
"""

import json
from functools import cached_property
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Exceeds the lookahead of a split pattern or normalization rule.
LOOKAHEAD_CHARS = 8
# SentencePiece's whitespace marker.
WORD_MARK = "▁"


class JsonVocabulary:
    """Adapter for a ``tokenizers`` file. Boundaries are pre-token starts, since no token spans two pre-tokens."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        config = json.loads(definition)
        self.margin = LOOKAHEAD_CHARS + max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        self.counts_by_segment = _splits_before_spaces(config)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def boundaries(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        """Return the token count and an (offset, preceding token count) pair for each boundary."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        boundary_indices = (
            i for i in range(1, len(word_ids)) if word_ids[i] != word_ids[i - 1]
        )
        return len(word_ids), [(offsets[i][0], i) for i in boundary_indices]


class PieceVocabulary:
    """Adapter for a SentencePiece model. Boundaries are spaces that no piece merges with the preceding character."""

    margin = LOOKAHEAD_CHARS
    # Encoding a word in isolation would add a leading space that it does not have in context.
    counts_by_segment = False

    def __init__(self, model: bytes) -> None:
        self.model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _joined_to_spaces(self) -> set[str]:
        pieces = map(
            self._processor.id_to_piece, range(self._processor.get_piece_size())
        )
        return {
            prev_char
            for piece in pieces
            for prev_char, char in zip(piece, piece[1:])
            if char == WORD_MARK
        }

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        return len(self._processor.encode(text))

    def boundaries(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        """Return the token count and an (offset, preceding token count) pair for each boundary."""
        encoding = self._processor.encode(text, out_type="offset_mapping")
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]
        word_starts = (
            i for i in range(1, len(pieces)) if pieces[i].startswith(WORD_MARK)
        )
        boundary_indices = (
            i for i in word_starts if pieces[i - 1][-1] not in self._joined_to_spaces
        )
        return len(pieces), [(offsets[i][0], i) for i in boundary_indices]


Vocabulary = JsonVocabulary | PieceVocabulary


def read_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file. Executors do not need the file."""
    file = Path(path)
    if file.suffix == ".json":
        return JsonVocabulary(file.read_text(encoding="utf-8"))
    if file.suffix == ".model":
        return PieceVocabulary(file.read_bytes())
    raise ValueError(f"{path} is neither a .json nor a .model tokenizer")


def _splits_before_spaces(config: dict) -> bool:
    """Return whether the tokenizer applies the byte-level split pattern to the unmodified text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    spans_spaces = any(
        " " in token["content"] or token["rstrip"] for token in config["added_tokens"]
    )
    return uses_byte_level_regex and not (
        pre_tokenizer["add_prefix_space"] or config["normalizer"] or spans_spaces
    )
