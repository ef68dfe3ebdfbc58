"""A byte-pair tokenizer compiled into a deterministic transducer.

A state holds every start from which a vocabulary piece may still grow, with
the token before that start and its token count relative to the present one.
A transition reads one character and carries the number of tokens that the
text gains by it. Two neighbouring tokens stand in a tokenization exactly if
the merges of the two alone leave them apart, so each transition has one valid
last token. States are compiled when a text first reaches them.

No piece continues over the begin of white space, so a word with the spaces
before it always starts in the first state. Its result is kept and looked up.
"""

from __future__ import annotations

import re
from array import array

SPACE = "▁"
#: Words whose results a worker keeps at once.
KEPT_WORDS = 400_000
#: Compiled states that a worker keeps at once.
KEPT_STATES = 250_000

_UNITS = re.compile(" +[^ ]*")
_LAST = re.compile("(?<=[^ ]) ")


def read_vocabulary(model_file: str) -> dict[str, tuple[int, float]]:
    """Piece -> (id, score) of a sentencepiece BPE model, with its byte pieces under ``<0x..>``.

    Raises ValueError for a model whose pieces cannot be compiled: one without
    byte pieces, or with a piece that runs on over the begin of white space.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    if "<0x00>" not in pieces or any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError(f"{model_file} has no byte pieces, or pieces that hold several words")
    return pieces


def split_words(text: str) -> list[str]:
    """The words of a text that follows a space, each without the first space before it."""
    text = text.replace(SPACE, " ")
    words = text.split(" ")
    return [u[1:] for u in _UNITS.findall(" " + text)] if "" in words else words


class Transducer:
    """Counts and lists the tokens of texts for a vocabulary of scored pieces."""

    def __init__(self, vocabulary: dict[str, tuple[int, float]]):
        self.bytes = [vocabulary[f"<0x{b:02X}>"][0] for b in range(256)]
        self.pieces = {p: v for p, v in vocabulary.items() if not re.fullmatch("<0x..>", p)}
        self.growing = {p[:n] for p in self.pieces for n in range(len(p))}
        self.apart: dict[tuple[str, str], bool] = {}
        self.counts = Kept(self._count)
        self.ids = Kept(self._ids)
        self._reset()

    def _reset(self) -> None:
        self.states = [(("", "", 0),)]
        self.number = {self.states[0]: 0}
        self.moves: list[dict[str, tuple[int, int, str]]] = [{}]

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored neighbours merge first, leftmost on a tie."""
        parts = list(text)
        while len(parts) > 1:
            best = max(((self.pieces[a + b][1], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.pieces), default=None)
            if best is None:
                break
            at = -best[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stand_apart(self, before: str, piece: str) -> bool:
        known = self.apart.get((before, piece))
        if known is None:
            parts = [before, piece] if before else [piece]
            known = self.apart[before, piece] = self.merged(before + piece) == parts
        return known

    def _move(self, state: int, char: str) -> tuple[int, int, str]:
        """Compiles the transition: (next state, tokens gained, last token)."""
        if char not in self.pieces:  # its bytes are tokens that never merge
            move = (0, len(char.encode()), "")
        else:
            grown = [(start + char, before, count) for start, before, count in self.states[state]
                     if start + char in self.growing or start + char in self.pieces]
            last, gained = next((piece, count + 1) for piece, before, count in grown
                                if piece in self.pieces and self.stand_apart(before, piece))
            new = (*((s, b, c - gained) for s, b, c in grown if s in self.growing), ("", last, 0))
            at = self.number.get(new)
            if at is None:
                at = self.number[new] = len(self.states)
                self.states.append(new)
                self.moves.append({})
            move = (at, gained, last)
        self.moves[state][char] = move
        return move

    def _count(self, word: str) -> int:
        if len(self.states) > KEPT_STATES:
            self._reset()
        state = total = 0
        moves = self.moves
        for char in SPACE + word.replace(" ", SPACE):
            state, gained, _ = moves[state].get(char) or self._move(state, char)
            total += gained
        return total

    def _ids(self, word: str) -> bytes:
        if len(self.states) > KEPT_STATES:
            self._reset()
        text, state, last = SPACE + word.replace(" ", SPACE), 0, []
        for char in text:
            state, _, token = self.moves[state].get(char) or self._move(state, char)
            last.append(token)
        out, at = [], len(text)
        while at:
            token = last[at - 1]
            if token:
                out.append(self.pieces[token][0])
            else:
                out.extend(self.bytes[b] for b in reversed(text[at - 1].encode()))
            at -= len(token) or 1
        return array("i", reversed(out)).tobytes()

    def count(self, text: str) -> int:
        """Tokens of a whole text; 0 for an empty one."""
        return sum(map(self.counts.__getitem__, split_words(text))) if text else 0

    def count_words(self, text: str) -> int:
        """Tokens of whole words that start with the space before the first of them."""
        return sum(self.counts[word[1:]] for word in _UNITS.findall(text))

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as 32-bit integers."""
        return b"".join(map(self.ids.__getitem__, split_words(text))) if text else b""

    def chunk(self, text: str) -> tuple[str, int | None, str]:
        """The map of one chunk of a text: (head, tokens of the words between, tail).

        The head belongs to the word that the chunk before left open and the
        tail to the word that the next one ends. Whatever state the chunk
        starts in, the words between count the same. A chunk without the begin
        of a word is all head, with None as its count.
        """
        text = text.replace(SPACE, " ")
        first = _LAST.search(text)
        if first is None:
            return text, None, ""
        last = max(m.start() for m in _LAST.finditer(text))
        return text[:first.start()], self.count_words(text[first.start():last]), text[last:]


def transducer(key: str, vocabulary: dict[str, tuple[int, float]]) -> Transducer:
    """This worker's transducer for a vocabulary; it stays compiled between tasks."""
    if key not in _READY:
        _READY.clear()
        _READY[key] = Transducer(vocabulary)
    return _READY[key]


_READY: dict[str, Transducer] = {}


class Kept(dict):
    """Results by word, emptied when there are KEPT_WORDS of them."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, word: str):
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self.make(word)
        if len(word) < 64:
            self[word] = value
        return value
