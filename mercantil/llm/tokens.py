"""Token ids of texts by a public tokenizer file, one distinct word at a time.

The tokenizer drops white space and never joins characters across it, so a
text's ids are those of its words in turn.  Most words of a corpus recur; each
Python process remembers the ids of those it has seen.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache
from struct import pack

#: So many words are remembered at most, then the memory starts anew.
REMEMBERED_WORDS = 1_000_000
#: Marks that always form a token run of their own after an ASCII letter.
_MARKS = b".,!?;:|#*$%&"
#: Byte-level vocabularies write a printable byte as itself, and the others as characters from 256 on.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)}


@cache
def word_encoder(path: str) -> Callable[[bytes], bytes]:
    """A function from UTF-8 text to its ids as little-endian 32-bit numbers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    known: dict[bytes, bytes] = {}

    def learn(words: set[bytes]) -> None:
        rest = []
        for word in words:
            text = word.decode()
            if text.isalpha() and text.islower() and max(text) < "\u0100":
                # Plain letters need no normalizing or splitting, only the merges.
                found = tokenizer.model.tokenize(word.decode("latin-1").translate(_BYTE_NAMES))
                known[word] = pack(f"<{len(found)}I", *[t.id for t in found])
            else:
                rest.append(text)
        for text, found in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[text.encode()] = pack(f"<{len(found.ids)}I", *found.ids)

    def encode(text: bytes) -> bytes:
        # Ids don't depend on case, but the names of special tokens do.
        words = (text if b"<|" in text else text.lower()).split()
        new = set(words).difference(known)
        if new:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                new = set(words)
            bare = {w: w.rstrip(_MARKS) for w in new}
            marked = {w: b for w, b in bare.items() if b != w and b[-1:].isalpha()}
            parts = (new - marked.keys()) | set(marked.values()) | {w[len(b):] for w, b in marked.items()}
            learn(parts.difference(known))
            known.update((w, known[b] + known[w[len(b):]]) for w, b in marked.items())
        return b"".join(map(known.__getitem__, words))

    return encode
