"""A minimal acyclic finite-state transducer (FST) that maps a word's bytes to its token ids.

Each id is emitted on the earliest arc where all words using that arc agree on it. Suffixes with
the same remaining bytes and ids are then equivalent and stored only once. The file consists of
flat arrays that are searched in place, so all workers on a machine share one memory-mapped copy.
"""

import io
from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from ebbline.llm.arrays import byte_view, concat_lists, list_array, lengths_to_offsets

# An arc label is the byte value plus one; 0 marks the end of a word.
_END, _LABELS = 0, 257


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialise a :class:`Transducer` that accepts exactly the lexicon's words."""
    words = sorted(lexicon)
    outputs = [tuple(lexicon[word]) for word in words]
    states: dict[tuple, int] = {(): 0}

    def build_state(indices: Sequence[int], depth: int, n_emitted: int) -> int:
        """Build or reuse the state for these words after ``depth`` bytes and ``n_emitted`` ids."""
        arcs = []
        for byte, group in groupby(indices, lambda i: words[i][depth : depth + 1]):
            group = list(group)
            output_prefix = outputs[group[0]]
            if len(group) > 1:
                output_prefix = commonprefix(outputs[group[0] : group[-1] + 1])
            target = build_state(group, depth + 1, len(output_prefix)) if byte else 0
            arcs.append(
                (byte[0] + 1 if byte else _END, target, output_prefix[n_emitted:])
            )
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(range(len(words)), 0, 0)
    keys = [state * _LABELS + arc[0] for arcs, state in states.items() for arc in arcs]
    targets = [target for arcs in states for _, target, _ in arcs]
    arc_outputs = [arc_ids for arcs in states for *_, arc_ids in arcs]
    sections = (
        [start_state, len(keys)],
        keys,
        targets,
        lengths_to_offsets([len(arc_ids) for arc_ids in arc_outputs]),
        [id_ for arc_ids in arc_outputs for id_ in arc_ids],
    )
    buffer = io.BytesIO()
    np.save(
        buffer, np.concatenate([np.array(section, np.int64) for section in sections])
    )
    return buffer.getvalue()


class Transducer:
    """A memory-mapped FST compiled from a lexicon."""

    def __init__(self, path: str):
        table = np.asarray(np.load(path, mmap_mode="r"))
        self.start, self.n_arcs = table[:2].tolist()
        section_ends = np.cumsum([self.n_arcs, self.n_arcs, self.n_arcs + 1])
        self._keys, self._targets, offsets, ids = np.split(table[2:], section_ends)
        self._outputs = list_array(ids, offsets)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the words found and their ids. Traversal is vectorised across words."""
        data, offsets = byte_view(words)
        labels = np.insert(data.astype(np.int16) + 1, offsets[1:], _END)
        path_lengths = np.diff(offsets) + 1
        path_offsets = lengths_to_offsets(path_lengths)
        matched_arcs = np.full(len(labels), -1)
        positions = path_offsets[:-1]
        states = np.full(len(words), self.start)
        while len(positions) and self.n_arcs:
            keys = states * _LABELS + labels[positions]
            arcs = np.searchsorted(self._keys, keys).clip(max=self.n_arcs - 1)
            has_arc = self._keys[arcs] == keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != _END)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]
        is_known = matched_arcs[path_offsets[1:] - 1] >= 0
        outputs = self._outputs.take(matched_arcs[np.repeat(is_known, path_lengths)])
        return is_known, concat_lists(
            outputs, lengths_to_offsets(path_lengths[is_known])
        )
