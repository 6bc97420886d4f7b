"""Walk over a table's texts in bounded portions, inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

ROWS = 256                 # rows turned into Python objects at a time
CHARACTERS = 1 << 20
REMEMBERED = 1 << 18
SHORT = 64


def portions(batches: Iterator[pa.RecordBatch], size: int = CHARACTERS) -> Iterator[tuple]:
    """Lists of keys and of texts, the first two columns, of about ``size`` characters.

    A longer text makes a portion of its own or ends one. Null stays None.
    """
    keys, texts, total = [], [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                keys.append(key)
                texts.append(text)
                total += len(text or "")
                if total >= size:
                    yield keys, texts
                    keys, texts, total = [], [], 0
    if keys:
        yield keys, texts


class Remembered(dict):
    """Results of a function of short strings that recur, such as words."""

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, part):
        value = self.function(part)
        if len(part) <= SHORT and len(self) < REMEMBERED:
            self[part] = value
        return value
