"""Turn texts into token ids inside a task, encoding each distinct word only once."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from firsttry.llm.arrays import offsets
from firsttry.operators.in_task import register_pickle_by_value

CACHE_BYTES = 16 * 2**20
# Each call of the library has a fixed cost, so new pieces are passed to it this many in a string.
PIECES_PER_CALL = 256


class TokenEncoder:
    """A tokenizer of the ``tokenizers`` library, given as the JSON text of its file.

    A byte-level tokenizer never joins a visible character with the white space after it. Texts are
    cut there into pieces, and a piece met before gets the ids it had then. Other tokenizers see
    whole texts. Either way the ids are those of ``encode(text, add_special_tokens=False)``.
    """

    def __init__(self, definition: str, parse_special_tokens: bool):
        # A task has one core; the library's own threads would only compete for it and hold memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not parse_special_tokens

        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._by_piece = _is_plain_byte_level(self._tokenizer, vocabulary)
        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text. No text may be null."""
        if not self._by_piece:
            return [
                np.array(self._ids_of(text), np.uint32) for text in texts.to_pylist()
            ]
        data, text_starts = _strings_to_buffers(texts.cast(pa.large_string()))
        is_cut = _find_safe_boundaries(data)
        is_cut[text_starts] = True
        cuts = np.flatnonzero(is_cut)
        pieces = pc.dictionary_encode(_buffers_to_strings(data, cuts))
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        ends = ids.offsets.to_numpy()[np.searchsorted(cuts, text_starts[1:-1])]
        return np.split(ids.values.to_numpy(), ends)

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        places = pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        is_new = places < 0
        if is_new.any():
            new = pieces.filter(is_new)
            places[is_new] = len(self._pieces) + np.arange(len(new))
            self._pieces = pa.concat_arrays([self._pieces, new])
            self._ids = pa.concat_arrays([self._ids, self._encode_pieces(new)])
        return self._ids.take(places)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Join pieces where a cut would part them again, and divide the ids by their bytes."""
        data, starts = _strings_to_buffers(pieces)
        new_string = ~_find_safe_boundaries(data)[starts]
        new_string[::PIECES_PER_CALL] = True
        joined = _buffers_to_strings(data, starts[new_string]).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, joined)), np.uint32)
        return pa.ListArray.from_arrays(
            offsets(self._token_bytes[ids]).searchsorted(starts), ids
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))


def _is_plain_byte_level(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    """Whether no token crosses a safe cut, and a token has a character for each of its bytes."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and vocabulary.keys() >= set(splitter.alphabet())
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not any(token.lstrip or token.rstrip for token in added)
        and all(
            "!" <= character <= "~" for token in added for character in token.content
        )
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """For each gap in UTF-8 bytes, whether it lies between a visible character and white space."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    # Printable ASCII and the two-byte characters from U+00C0 are certainly not white space.
    last, lead = data[spaces - 1], data[spaces - 2]
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[spaces] = ((last > 0x20) & (last < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    return is_cut


def _strings_to_buffers(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The strings end to end, and where each starts, followed by where the last one ends."""
    _, bounds, content = strings.buffers()
    starts = np.frombuffer(bounds, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(content, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def _buffers_to_strings(data: np.ndarray, cuts: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )


register_pickle_by_value(__name__)
