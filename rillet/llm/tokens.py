"""Token ids of whole texts from a tokenizer file.

Files that merge plain bytes are read into the tiktoken library, which gives the same ids several times
faster. For others the ids of recent words are remembered. A text is cut at single spaces and line ends ahead of a word. Byte-level and word-end vocabularies alike
start a new token there, so the pieces' ids, joined, are the text's ids. Most pieces are words seen
before, which makes this several times faster than encoding whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cache
from unicodedata import is_normalized, normalize

import numpy as np

from rillet.llm.byte_tokens import PATTERN, parts

# Before the last white space ahead of a word, for texts with wider gaps. White space beyond ASCII
# starts with other bytes than these.
_CUT = re.compile(rb"(?=[ \n][!-~\xc3-\xdf])")
_TAIL = ".,:;!?|*#$%&"
# Punctuation right after a small letter, a to z or with a Western European accent.
# A pattern for each mark is several times faster than one for all.
_ENDED = [(mark, re.compile(re.escape(mark) + rb"(?:(?<=[a-z].)|(?<=\xc3[\xa0-\xb6\xb8-\xbf].))")) for mark in map(str.encode, _TAIL)]
# Byte-level models write each byte as one visible character: those that Latin-1 can't show follow U+00FF.
_BYTES = dict(zip([*range(33), *range(127, 161), 173], range(256, 324)))
# Pieces to remember at most; the memory is emptied when it holds more.
REMEMBERED = 400_000


def byte_encoding(path: str):
    """The file's vocabulary as a tiktoken encoding; None if it does more than merge bytes by rank."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    model, split = rules["model"], rules["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
    if rules["normalizer"] or not plain or model["type"] != "BPE" or any(model.get(k) for k in ("end_of_word_suffix", "continuing_subword_prefix", "ignore_merges")):
        return None
    vocabulary = model["vocab"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
    merged = [vocabulary[left + right] for left, right in pairs]
    if merged != sorted(merged):  # tiktoken merges by ascending id
        return None
    visible = {number: byte for byte, number in _BYTES.items()}
    special = {token["content"] for token in rules["added_tokens"]}
    ranks = {word.translate(visible).encode("latin-1"): number for word, number in vocabulary.items() if word not in special}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@cache
def _visible(character: str) -> str:
    return character.encode().decode("latin-1").translate(_BYTES)


class Pieces(dict):
    """The packed ids of each piece, found when first asked for."""

    def __init__(self, find: Callable[[bytes], bytes]):
        self.find = find

    def __missing__(self, piece: bytes) -> bytes:
        ids = self[piece] = self.find(piece)
        return ids


class PieceEncoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.model = self.tokenizer.model
        self.bytes = byte_encoding(path)
        self.known = Pieces(self._find)
        # Some files drop white space and capitals and set punctuation apart, so that words in small
        # letters are all there is to a text.
        self.folds = self._encode("A b\t\nÉ,\r\v\f  D! ") == b"".join(map(self._encode, "abé,d!"))
        # Plain words can go straight to the model, in a third of the time. The file decides how a
        # space ahead of them is marked there.
        self.ahead = "" if self.folds else " "
        probes = ["a", "the", "words", "unlikelyish", "façade", "über"]
        self.mark = next((mark for mark in ("", " ") if all(self._model(mark + w) == self._encode(self.ahead + w) for w in probes)), None)
        self.plain = self.folds and self.mark == ""

    def _pack(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def _model(self, word: str) -> bytes:
        visible = word if word.isascii() and word[:1] != " " else "".join(map(_visible, word))
        return self._pack([token.id for token in self.model.tokenize(visible)])

    def _encode(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _find(self, piece: bytes) -> bytes:
        """The ids of a new piece. Punctuation at its end is encoded on its own, unless the letter
        before it turns into more than a letter in another spelling."""
        if self.plain and piece.isalpha() and piece.islower():
            return self._pack([token.id for token in self.model.tokenize(piece.decode())])
        text = piece.decode()
        stem = text.rstrip(_TAIL)
        last = stem[-1:]
        if len(stem) < len(text) and last.isalnum() and (last.isascii() or normalize("NFC", last.lower()).isalpha()):
            tail = len(stem) - len(text)
            return self.known[piece[:tail]] + self.known[piece[tail:]]
        word = text[len(self.ahead):]
        if self.folds and not word.islower() and "Σ" not in word and is_normalized("NFC", word):  # Python writes Σ as ς at a word's end
            word = word.lower()
        if self.mark is not None and text.startswith(self.ahead) and word.isalpha() and word.islower() and is_normalized("NFC", word):
            return self._model(self.mark + word)
        return self._encode(text)

    def _cut(self, text: str) -> list[bytes]:
        data = text.encode()
        if not self.folds:
            return _CUT.split(data)
        # An accent of its own, U+0300 to U+036F, may join a small letter and not the capital.
        if b"\xcc" not in data and b"\xcd" not in data:
            data = data.lower()
        for mark, ended in _ENDED:
            if mark in data:
                data = ended.sub(b" " + mark, data)
        return data.split()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, without special tokens; a null text has none."""
        if self.bytes is not None:
            return [np.array([i for part in parts(text or "") for i in self.bytes.encode_ordinary(part)], self.dtype) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, self._cut(text or ""))), self.dtype) for text in texts]


@cache
def shared_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process, so that later tasks know its pieces."""
    return PieceEncoder(path)
