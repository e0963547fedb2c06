"""Edge-case rows appended to the sample tables.

All texts, addresses and malformed records here are synthetic test data.
"""

from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa

from tests.support import Sample

NAN, INF = float("nan"), float("inf")
MAX_ID = 2**63 - 1

TEXTS = [
    None,
    "",
    " \t ",
    "?!...",
    "the of and",
    "null",
    "NaN",
    '"',
    '""',
    "\\",
    'ends with \\", a quote',
    "#not a comment",
    " lead and trail ",
    "line\nfeed, carriage\rreturn and\r\nboth\r",
    "a<br>b <unclosed and <i\n>split</i>",
    "mail me@shop.example.org+you@x.yz or http://shop.example/p?q=1 ftp://a%2fb%zz",
    "한글 abc 漢字 ㄱㅣ 々 鿃鿄 カタカナ",
    "Café café ＦＵＬＬ Brand™ ½ łódź",
    "no break　wide line\u0085next\u001fkeeps",
    "It's-a test! don’t",
    "🎁 ￮ 𐐨 snake_case 007",
    "boxes wolves ponies women glasses sses ies",
    "echo echo echo echo echo",
    "x" * 20_000 + "@ " + "long text goes on " * 300,
]


def _make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, tzinfo=timezone.utc)


def _pairs(first_id: int) -> list[tuple]:
    rotated = TEXTS[3:] + TEXTS[:3]
    identical_pairs = [(first_id + i, text, text, text) for i, text in enumerate(TEXTS)]
    return identical_pairs + [
        (first_id + 100 + i, a, b, a) for i, (a, b) in enumerate(zip(TEXTS, rotated))
    ]


def _make_prediction_row(
    pair_id,
    model,
    label,
    prediction,
    probs,
    scores,
    scored_at=_make_timestamp(3, 23),
    fold=0,
) -> tuple:
    return (
        pair_id,
        model,
        fold,
        "odd query",
        None,
        label,
        prediction,
        *probs,
        *scores,
        scored_at,
    )


_EVEN, _FLAT = (0.25,) * 4, (0.0, -0.0, 0.0, -0.0)
_HEADER = (
    '"id",query,product_title,product_description,median_relevance,"relevance_variance"'
)
_RECORDS = [
    _HEADER,
    '1,"a ""b"", c","x\r\ny",\\,4,',
    '007, a ,"",null,"1",10.50',
    '2,"' + 'long ""text"" ' * 3_000 + '",t,d,2,0',
    '3,a"b,t,d,2,0',
    '4,"a"b,t,d,2,0',
    '5,"open,t,d,2,0',
    "6,a,t,d,2,0\n",
    "7,a,t,d,2,0,",
    '8,a,t,d,2,0,"',
    f"{MAX_ID},a,t,d,2,0",
    f"{MAX_ID + 1},a,t,d,2,0",
    "-9,a,t,d,2,0",
    "１,a,t,d,2,0",
    '"10\n",a,t,d,2,0',
    "11,a,t,d,02,0",
    "12,a,t,d,2,1.",
    '13,a,t,d,2,"1\n"',
    ",,,,,",
    None,
]

ROWS = {
    "train_pairs": [
        *[(*pair, (None, 0, 1, 2, 3, 4)[pair[0] % 6], None) for pair in _pairs(1)],
        *[(-7, "echo", "echo", "copied many times", 1, 0.5)] * 40,
        (MAX_ID, "echo", "Echo echo!", None, 3, 1e-7),
    ],
    "test_pairs": [
        *_pairs(1),
        *[(500 + i, "echo", "Echo" + "!" * i, None) for i in range(14)],
    ],
    "judgment_feed": [
        *[
            (
                pair[0],
                pair[0] + 1_000,
                *pair[1:],
                2,
                None,
                _make_timestamp(2),
                _make_timestamp(3),
            )
            for pair in _pairs(1)
        ],
        (
            301,
            -7,
            "newest first",
            "echo",
            None,
            4,
            None,
            _make_timestamp(9),
            _make_timestamp(2),
        ),
        (
            302,
            -7,
            "older but late",
            "echo",
            None,
            2,
            None,
            _make_timestamp(1),
            _make_timestamp(27),
        ),
        (
            303,
            -7,
            "invalid rating",
            "echo",
            None,
            7,
            None,
            _make_timestamp(20),
            _make_timestamp(27),
        ),
        (
            304,
            -8,
            "new pair",
            None,
            None,
            1,
            None,
            _make_timestamp(4),
            _make_timestamp(4),
        ),
        *[
            (
                305,
                -8,
                "tie, greater feed id",
                None,
                None,
                3,
                None,
                _make_timestamp(4),
                _make_timestamp(26),
            )
        ]
        * 2,
        (306, -9, "never judged", None, None, 3, None, None, _make_timestamp(5)),
    ],
    "csv_records": [(i, "odd.csv", record) for i, record in enumerate(_RECORDS)],
    "scored_pairs": [
        *[
            _make_prediction_row(i, "always right", 4, 4, _EVEN, _FLAT, fold=i % 2)
            for i in range(4)
        ],
        *[
            _make_prediction_row(
                i, "all tied", 1 + i % 3, 2, _EVEN, (_FLAT[i % 2],) * 4
            )
            for i in range(6)
        ],
        _make_prediction_row(
            1, "oversampled", 2, 3, (NAN, 0.2, 0.3, 0.1), (1.0, INF, 0.0, 0.0)
        ),
        _make_prediction_row(1, "augmented", 2, 3, _EVEN, (1.0, -INF, 0.0, 0.0)),
        *[
            _make_prediction_row(
                2, "oversampled", 9, None, _EVEN, (None, 1.0, NAN, 2.0), None
            )
        ]
        * 3,
        _make_prediction_row(2, "augmented", None, 0, _EVEN, (1.0, 1.0, 1.0, 1.0)),
    ],
    "pair_vectors": [
        (1, 1, None),
        (2, 1, []),
        (3, 2, [1.0] * 63),
        (4, 2, [1.0] * 63 + [NAN]),
        (5, 3, [1.0] * 63 + [None]),
        (6, 3, [-INF] * 64),
        (7, None, [0.0] * 64),
        *[(10 + i, 1, [0.0] * 64) for i in range(8)],
    ],
    "rejected_ids": [(2, None), (2, "twice"), (999, "matches nothing")],
    "thesaurus": [
        *[(1, "n", lemma) for lemma in ("Echo", "sound_wave", "re-verb", "42")],
        *[
            (2, "n", lemma)
            for lemma in ("box", "boxe", "wolf", "pony", "woman", "glass", "glasses")
        ],
    ],
    "irregular_nouns": [("ponies", "unknown"), ("women", "woman"), ("women", "wolf")],
    "word_vectors": [("echo", [0.0] * 256), ("long", [NAN] * 256), ("text", [1.0] * 3)],
}


def copy_with_edge_cases(source: Path, target: Path) -> Sample:
    """Copy the tables in ``source`` to ``target``, appending the edge-case rows."""

    def append_edge_cases(name: str, table: pa.Table) -> pa.Table:
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in ROWS.get(name, [])
        ]
        return pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])

    return Sample(source).changed(target, append_edge_cases)
