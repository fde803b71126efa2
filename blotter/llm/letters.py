"""Convert texts to lowercase code points for models that ignore non-letter characters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import lengths_to_offsets


def fold_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's lowercase code point (0 for non-letters) and the text offsets.

    A 0 separator is appended to each text so that no run of letters spans two texts.
    """
    lowercased = pc.utf8_lower(texts).to_pylist()
    joined = "".join(f"{text} " for text in lowercased)
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets([len(text) + 1 for text in lowercased])
    return codes * np.strings.isalpha(codes.view("<U1")), offsets
