"""Fast exact encoding with a byte-level BPE tokenizer file.

A tokenizer of this kind splits a text into pieces before it merges bytes, so
a piece's ids do not depend on its neighbours. ``WordEncoder`` cuts texts at
spaces where the tokenizer cuts too, encodes each distinct piece once and joins
the remembered ids. The result equals encoding the whole text. For many texts,
the distinct words of all of them are encoded in one pass.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beepframe.llm.common import WORDS, slices, worker_state

#: How byte-level tokenizers without a pattern of their own cut texts.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LONG_SPACE = re.compile(r"\s\s+")
#: Stand for the blanks and line ends of longer white space, where texts aren't cut. Unicode keeps both free for such uses.
_BLANK, _LINE_END = "\ufdd0", "\ufdd1"
_HIDDEN = str.maketrans(" \n", _BLANK + _LINE_END)
#: White space for Arrow's patterns, whose own class is ASCII only.
_SPACE = r"\s\v\x{1c}-\x{1f}\x{85}\p{Z}"
_UNEVEN = f"[{_SPACE}][{_SPACE}]"
#: Words that begin and end with other characters, and words with white space too long for one pass.
_WHOLE_WORD, _VERY_LONG_SPACE = f"(?s)^\\n?[^{_SPACE}](.*[^{_SPACE}])?$", f"[{_SPACE}]{{200}}"
#: Bytes of text whose distinct words are encoded together.
TEXT_BYTES = 32 << 20


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell bytes: printable ones as themselves, the rest from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts to little-endian ids, remembering up to ``most_words`` words."""

    def __init__(self, path: str, most_words: int = 1_000_000) -> None:
        import regex
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype("<u2" if self.code == "H" else "<u4")
        #: Lower-casing tokenizers drop white space.
        self.lowers = self.tokenizer.normalizer is not None
        splits = json.loads(self.tokenizer.to_str())["pre_tokenizer"].get("pretokenizers", [{}])
        self.pattern = splits[0].get("pattern", {}).get("Regex", BYTE_LEVEL)
        self.pieces = regex.compile(self.pattern).findall
        self.most_words = most_words
        self.letters = _byte_letters()
        self.merge = self._merger()
        self.known: dict[str, bytes] = {}
        self.inner: dict[str, bytes] = {}

    def _merger(self):
        """The library's merge step for one piece, or an equal faster one.

        Where token ids are merge ranks, tiktoken merges by the same table.
        """
        if self.lowers:
            tokenize, code = self.model.tokenize, self.code
            return lambda raw: array(code, [t.id for t in tokenize("".join(map(self.letters.__getitem__, raw)))]).tobytes()
        import tiktoken

        back = {letter: byte for byte, letter in self.letters.items()}
        ranks = {
            bytes(map(back.__getitem__, token)): i
            for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
            if all(c in back for c in token) and not token.startswith("<|endoftext")
        }
        self.ranks = tiktoken.Encoding("pieces", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = list(map(len, ranks))
        merge = self.ranks._core_bpe.encode_single_piece
        return lambda raw: array(self.code, merge(raw)).tobytes()

    def _word(self, word: str) -> bytes:
        if self.lowers:
            if not word.isascii() and max(word) >= "Ā":
                return array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
            word = word.lower()
        known, parts = self.known, self.pieces(word)
        if len(parts) == 1:
            return self.merge(parts[0].encode())
        for p in parts:
            if p not in known:
                known[p] = self.merge(p.encode())
        return b"".join(map(known.__getitem__, parts))

    def _inner(self, word: str) -> bytes:
        """The ids of a word and the single white space before it."""
        return self._word(word if word[:1] == "\n" else " " + word)

    def _joined(self, words: list[str], known: dict[str, bytes], make: Callable[[str], bytes]) -> bytes:
        new = set(words).difference(known)
        if new:
            if len(known) > self.most_words:
                known.clear()
                new = set(words)
            for w in new:
                known[w] = make(w)
        return b"".join(map(known.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, as bytes of ``dtype``."""
        if self.lowers:  # white space is dropped
            try:
                text.encode("latin-1")
                text = text.lower()
            except UnicodeEncodeError:
                pass  # other scripts have lower-casing rules of their own
            return self._joined(text.replace("\n", " ").split(" "), self.known, self._word)
        words, gaps = text.split(), text.count(" ") + text.count("\n")
        if len(words) - 1 == gaps == len(text) - sum(map(len, words)):  # one blank or line end between words, no other white space
            first, *rest = text.replace("\n", " \n").split(" ")
            return self._word(first) + self._joined(rest, self.inner, self._inner)
        first, *rest = _INNER_SPACE.split(text)
        return self._joined([first, *[" " + w for w in rest]], self.known, self._word)

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """``encode`` of each text of a column without nulls."""
        if self.lowers:
            yield from (self.encode(text.as_py()) for text in texts)
            return
        for a, b in slices(pc.binary_length(texts).to_numpy(), TEXT_BYTES):
            yield from self._encode_together(texts[a:b].cast(pa.string()))

    def _encode_together(self, texts: pa.Array) -> Iterator[bytes]:
        """Cuts texts into words, encodes the distinct ones and puts their ids in the words' places."""
        if len(self.known) > self.most_words:
            self.known.clear()
        if pc.any(pc.match_substring_regex(texts, f"[{_BLANK}{_LINE_END}]")).as_py():
            yield from map(self.encode, texts.to_pylist())
            return
        if pc.any(pc.match_substring_regex(texts, _UNEVEN)).as_py():
            texts = pa.array([_LONG_SPACE.sub(lambda m: m[0].translate(_HIDDEN), t) for t in texts.to_pylist()], pa.string())
        cut = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        places, words = cut.offsets.to_numpy(), cut.values.dictionary_encode()
        distinct = pc.replace_substring(pc.replace_substring(words.dictionary, _BLANK, " "), _LINE_END, "\n")
        firsts = distinct.take(words.indices.take(cut.offsets[:-1])).to_pylist()
        ids = self._encode_words(distinct).take(words.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int32)
        for first, a, b in zip(firsts, ends[places[:-1] + 1].tolist(), ends[places[1:]].tolist()):
            yield self._word(first) + data[a:b].to_pybytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word and the blank before it; a word that starts with a line end has no blank.

        Nearly all are encoded as one text; the widths of its tokens tell where each word ends.
        """
        together = pc.and_not(pc.match_substring_regex(words, _WHOLE_WORD), pc.match_substring_regex(words, _VERY_LONG_SPACE))
        many, others = words.filter(together), words.filter(pc.invert(together)).to_pylist()
        ids = np.array(self.ranks.encode_ordinary("".join([w if w[0] == "\n" else " " + w for w in many.to_pylist()])), self.dtype)
        ends = np.cumsum(pc.binary_length(many).to_numpy() + ~pc.starts_with(many, "\n").to_numpy(zero_copy_only=False))
        offsets = np.concatenate([[0], np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1]) * self.dtype.itemsize
        encoded = pa.Array.from_buffers(pa.binary(), len(many), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])
        encoded = pa.concat_arrays([encoded, pa.array([self._inner(w) for w in others], pa.binary())])
        mask = together.to_numpy(zero_copy_only=False)
        return encoded.take(pa.array(np.where(mask, np.cumsum(mask) - 1, len(many) + np.cumsum(~mask) - 1)))


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file."""
    return worker_state(WORDS, lambda: WordEncoder(path), ("encoder", path))
