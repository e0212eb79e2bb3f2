"""Parse a message's raw NMEA sentences: `!AIVDM,count,number,sequence,channel,payload,fill*checksum`."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from plimsoll.functions.columns import ColumnOrName

# Header fields at the start of every payload, and their widths in bits.
HEADER_BITS = {"raw_type": 6, "raw_repeat": 2, "raw_mmsi": 30}

_SENTENCE_PATTERN = r"[^\r\n]+"
_CHECKSUM_PATTERN = r"^![\x00-\x7f]*\*[0-9A-Fa-f]{2}$"


def split_sentences(nmea: ColumnOrName) -> Column:
    """Split `nmea` into an array of non-empty lines."""
    return regexp_extract_all(nmea, lit(_SENTENCE_PATTERN), 0)


def count_sound_sentences(nmea: pa.Array) -> pa.Array:
    """Count the total sentences and the sentences with a valid checksum in each message."""
    line_lists = pc.split_pattern(
        pc.replace_substring(nmea.fill_null(""), "\r", "\n"), "\n"
    )
    lines = line_lists.flatten()
    row_ids = pc.list_parent_indices(line_lists).to_numpy()
    lengths = pc.binary_length(lines).to_numpy()
    has_checksum = np.asarray(pc.match_substring_regex(lines, _CHECKSUM_PATTERN))

    codes = np.frombuffer(lines.filter(has_checksum).buffers()[2] or b"", np.uint8)
    ends = np.cumsum(lengths[has_checksum])
    prefix_xor = np.bitwise_xor.accumulate(codes)
    # A hex digit's value is its low four bits, plus 9 if it is a letter.
    high, low = (
        (digit & 0x0F) + 9 * (digit >> 6)
        for digit in (codes[ends - 2], codes[ends - 1])
    )
    is_valid = (
        prefix_xor[ends - 4] ^ prefix_xor[ends - lengths[has_checksum]]
    ) == 16 * high + low
    counts = (
        np.bincount(ids, minlength=len(nmea))
        for ids in (row_ids[lengths > 0], row_ids[has_checksum][is_valid])
    )
    return pa.StructArray.from_arrays(
        [count.astype(np.int32) for count in counts], ["n_sentences", "n_sound"]
    )


def read_payload_fields(
    batches: Iterator[pa.RecordBatch], widths: dict[str, int]
) -> Iterator[pa.RecordBatch]:
    """Replace the `payload` column with its leading unsigned bit fields, at most 60 bits in total.

    Each character encodes six bits. The fields are null if the payload is too short or the prefix
    being decoded contains invalid characters.
    """
    n_characters = math.ceil(sum(widths.values()) / 6)
    sextet_lookup = np.zeros(256, np.int64)
    sextet_lookup[[*range(48, 88), *range(96, 120)]] = np.arange(64)
    place_values = 64 ** np.arange(n_characters)[::-1]
    shifts = 6 * n_characters - np.cumsum(list(widths.values()))

    for batch in batches:
        is_valid = pc.match_substring_regex(
            batch["payload"], f"^[0-W`-w]{{{n_characters}}}"
        ).fill_null(False)
        prefixes = pc.utf8_slice_codeunits(
            pc.if_else(is_valid, batch["payload"], "0" * n_characters), 0, n_characters
        )
        codes = (
            prefixes.to_numpy(zero_copy_only=False)
            .astype(f"S{n_characters}")
            .view(np.uint8)
        )
        bits = sextet_lookup[codes.reshape(-1, n_characters)] @ place_values
        result = batch.drop_columns("payload")
        for (name, width), shift in zip(widths.items(), shifts):
            values = (bits >> shift) & ((1 << width) - 1)
            result = result.append_column(
                name, pa.array(values, mask=~np.asarray(is_valid))
            )
        yield result
