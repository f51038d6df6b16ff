"""Token ids of whole texts, from a tokenizer file of the tokenizers library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

# Words that a worker learns before it forgets those not seen since as many words ago.
REMEMBERED_WORDS = 300_000
# Longer words are encoded each time, so that a few huge ones can't fill the memory.
REMEMBERED_BYTES = 64
# Text whose unknown words are encoded in one call.
CHUNK_BYTES = 4 << 20
# Words of letters that are encoded as one text.
JOINED_WORDS = 100
# Texts in one call of the tokenizer, whose results take far more memory than their ids.
CALL_TEXTS = 50


def each_encoded(tokenizer: Tokenizer, texts: list[str], at_once: int = CALL_TEXTS) -> Iterator[bytes]:
    """The ids of each text, so many of them in one call."""
    for i in range(0, len(texts), at_once):
        for found in tokenizer.encode_batch_fast(texts[i : i + at_once], add_special_tokens=False):
            yield array("I", found.ids).tobytes()


class WordEncoder:
    """UTF-8 texts to token ids, remembering the ids of each word.

    For tokenizers that lower-case, drop white space and never let a token reach
    from letters to other characters (such as word-level BPE), the ids of a text
    are the ids of its words in turn, and those of a word are the ids of its
    letters and of the punctuation behind them.  Running text repeats its words,
    so most of them cost one lookup.  New words of letters alone skip the
    tokenizer's normalization and splitting, which would leave them as they are.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix, ids = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.ends = np.zeros(max(ids.values()) + 1, bool)
        self.ends[[i for token, i in ids.items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        whole, letters, parts = set(), set(), []
        for word in words:
            text = word.decode("utf-8", "replace")
            core = text.rstrip(".,;:!?")
            low = core.lower()
            # A capital sigma has two lower-case forms, and some capitals become a letter and a mark.
            if core.isalpha() and low.isalpha() and is_normalized("NFC", core) and "\u03a3" not in core:
                core, end = low.encode(), text[len(core) :].encode()
                parts.append((word, core, end))
                letters.add(core)
                whole.add(end)
            else:
                whole.add(word)
        self._learn_letters([w for w in letters if w not in self.known])
        new = [w for w in whole if w not in self.known]
        found = each_encoded(self.tokenizer, [w.decode("utf-8", "replace") for w in new], CALL_TEXTS * JOINED_WORDS)
        self.known.update(zip(new, found, strict=True))
        self.known.update((word, self.known[core] + self.known[end]) for word, core, end in parts)

    def _learn_letters(self, new: list[bytes]) -> None:
        """Encode many words as one text; the ids that end a word tell them apart."""
        joined = [b" ".join(new[i : i + JOINED_WORDS]).decode() for i in range(0, len(new), JOINED_WORDS)]
        held = b"".join(each_encoded(self.letters, joined))
        cuts = (4 * (np.flatnonzero(self.ends[np.frombuffer(held, "<u4")]) + 1)).tolist()
        self.known.update((w, held[a:b]) for w, a, b in zip(new, [0, *cuts], cuts, strict=False))
        if len(cuts) != len(new):
            raise ValueError("the tokenizer doesn't end every word with a token of its own")

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """All ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        held: list[bytes] = []
        size = 0
        for text in texts:
            held.append(text or b"")
            size += len(held[-1])
            if size >= CHUNK_BYTES:
                yield from self._encode_chunk(held)
                held, size = [], 0
        yield from self._encode_chunk(held)

    def _encode_chunk(self, texts: list[bytes]) -> Iterator[bytes]:
        """Number the distinct words of some texts, look up each once, and put their ids in place."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
        words = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        coded = words.flatten().dictionary_encode()
        every = coded.dictionary.view(pa.binary()).to_pylist()
        new = {w for w in every if w not in self.known}
        seen = new.intersection(self.older)
        self.known.update((word, self.older[word]) for word in seen)
        new -= seen
        self._learn(new)
        ids = pa.array(map(self.known.__getitem__, every), pa.binary(), size=len(every)).take(coded.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, "i4")[words.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        for first, end in zip(ends, ends[1:], strict=False):
            yield data[first:end].to_pybytes() if end > first else b""
        for word in new:
            if len(word) > REMEMBERED_BYTES:
                del self.known[word]


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder; it keeps what it learned for the worker's next tasks.

    A task has one core, so the tokenizer's own threads would only compete with other tasks.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, which travels to the executors inside the task."""
    return Path(path).read_text(encoding="utf-8")
