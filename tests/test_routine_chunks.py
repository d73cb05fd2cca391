"""The prefilter that skips routine chunks never drops a chunk that contains a fault."""

import pytest

from fleetframe.operators import decode, transfers
from fleetframe.sources.tables import read_captures
from tests.builders import make_capture, write_data_dir

# Synthetic messages, which the test below also uses to generate corrupted variants.
ROUTINE_CHUNKS_BY_OP = {
    "image_pull": [
        '{"status":"Downloading","progressDetail":{"current":10,"total":0},"progress":"[=\\u003e ]","id":"l1"}\r\n',
        '{"Id": "l1", "ProgressDetail": {}, "Status": "größe \\"1\\""}',
    ],
    "image_build": ['{"stream":"Step 1 : RUN a\\\\b\\n"}\n', '{"Stream": ""}'],
}
INSERTIONS = [
    *'"\\,:{}[] 0-.eux\n\t\x00',
    ',"error":"e"',
    '"Error":"e",',
    ',"status":1',
    ',"stream":null',
]


def generate_corruptions(text):
    for offset in range(len(text) + 1):
        yield text[:offset]
        for insertion in ("", *INSERTIONS):
            yield text[:offset] + insertion + text[offset:]
            yield text[:offset] + insertion + text[offset + 1 :]


@pytest.mark.parametrize(
    ("op", "decoder"),
    [("image_pull", decode.transfer_messages), ("image_build", decode.build_messages)],
)
def test_fault_candidates_include_every_fault(spark, tmp_path, op, decoder):
    def collect_fault_bodies(df):
        return {
            row.body
            for row in decoder(df)
            .filter(transfers.fault_text().isNotNull())
            .select("body")
            .collect()
        }

    bodies = sorted(
        {
            body
            for texts in ROUTINE_CHUNKS_BY_OP.values()
            for text in texts
            for body in generate_corruptions(text)
        }
    )
    captures_df = read_captures(
        spark,
        write_data_dir(
            tmp_path,
            captures=[make_capture(op, n, body) for n, body in enumerate(bodies)],
        ),
    )
    candidates_df = transfers.filter_fault_candidates(captures_df)
    assert candidates_df.filter(
        candidates_df["body"].isin(ROUTINE_CHUNKS_BY_OP[op])
    ).isEmpty()
    fault_bodies = collect_fault_bodies(captures_df)
    assert (
        len(fault_bodies) > 1000 and collect_fault_bodies(candidates_df) == fault_bodies
    )
