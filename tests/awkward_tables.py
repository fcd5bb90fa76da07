"""Small tables of edge cases. All patients, files and corrupt lines are synthetic test data."""

from datetime import datetime, timedelta
from itertools import cycle, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from filmroom.conditions import CONDITIONS, title
from tests.helpers import encode_png

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 3, 9, 2, 30)
BOUNDARY_INTEGERS = [-(2**63), -(2**41), -65537, -1, 0, 65535, 65536, 2**40, 2**63 - 1]
IMAGE_SHAPES = [
    (1, 1, 1),
    (1, 300, 1),
    (300, 1, 3),
    (256, 256, 1),
    (257, 513, 3),
    (2, 3, 3),
    (700, 129, 1),
]
EDGE_CASE_FILE_NAMES = [
    "a b+c%20.png",
    'q"uo,te.png',
    "caf\u00e9.png",
    "cafe\u0301.png",
    "UPPER.png",
    "x" * 3000,
]
INVALID_FILE_NAMES = ["failed.png", "null.png", "cut.png", "alpha.png", "huge.png"]
FILE_NAMES = [f"{index}.png" for index in range(24)] + EDGE_CASE_FILE_NAMES


def write(template_dir: Path, output_dir: Path, empty: bool = False) -> str:
    """Write all tables to ``output_dir``, reusing the schemas and model parameters in ``template_dir``."""
    pq.write_table(
        pq.read_table(template_dir / "model_params.parquet"),
        output_dir / "model_params.parquet",
    )
    for builder in _TABLE_BUILDERS:
        schema = pq.read_schema(template_dir / f"{builder.__name__}.parquet")
        rows = [] if empty else list(builder(np.random.default_rng(7)))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        shuffled = table.take(np.random.default_rng(1).permutation(len(rows)))
        pq.write_table(shuffled, output_dir / f"{builder.__name__}.parquet")
    return str(output_dir)


def label_manifest(random):
    paths = [
        f"train/{name}"
        for name in FILE_NAMES + INVALID_FILE_NAMES + ["gone.png", "upper.png"]
    ] + ["train/3.png"] * 30
    paths += [
        None,
        None,
        "",
        "train",
        "nittrain//4.png",
        "5.png",
        "solution/6.png",
        " train/7.png",
    ]
    for index, (row_no, path) in enumerate(
        zip(_sparse_numbers(random, len(paths)), paths)
    ):
        labels = [
            random.choice([1.0, 1.0, -1.0, -1.0, 0.0, NAN, None, 2.5, -0.0])
            for _ in CONDITIONS
        ]
        labels[CONDITIONS.index("fracture")] = NAN if index % 2 else None
        yield row_no, random.choice(
            [1, 1, 2, 2**40, None]
        ), path, None, None, None, None, *labels


def id_manifest(random):
    names = (
        FILE_NAMES[:9]
        + EDGE_CASE_FILE_NAMES[:3]
        + ["cut.png", "gone.png", "3.png", "3.png"]
    )
    rows = [
        (id_list, f"/train/{name}")
        for id_list in ("test", "solution")
        for name in names
    ]
    rows += [
        ("test", None),
        ("solution", None),
        ("solution", ""),
        ("solution", "solution/own.png"),
    ]
    rows += [
        ("test", "train/1.png"),
        ("test", "train/2.png"),
        ("test", "train/cut.png"),
    ]
    for row_no, (id_list, path) in zip(_sparse_numbers(random, len(rows)), rows):
        yield row_no, id_list, random.choice([None, 7, 7, 2**63 - 1, -5, 12]), path


def xray_images(random):
    shapes = IMAGE_SHAPES + [
        (random.integers(5, 30), random.integers(5, 30), 1) for _ in FILE_NAMES
    ]
    for name, shape in zip(FILE_NAMES + ["unlisted.png"], shapes):
        yield f"/archive/train/{name}", 1, START, *map(int, shape), _random_pixels(
            random, shape
        ).tobytes()
    yield "/archive/own.png", None, START, 4, 4, 1, bytes([255] * 16)
    invalid_images = [
        (-1, -1, -1, b""),
        (None,) * 4,
        (3, 3, 1, b"12"),
        (1, 1, 4, b"1234"),
        (2**31 - 1, 2**31 - 1, 3, b"123"),
    ]
    for name, image in zip(INVALID_FILE_NAMES, invalid_images):
        yield f"/archive/train/{name}", 1, START, *image


def image_files(random):
    def make_png(*shape, **options):
        return encode_png(_random_pixels(random, shape), **options)

    deliveries = [
        ("0.png", 1, make_png(9, 7, 3)),
        ("1.png", 0, make_png(4, 4, 1)),
        ("2.png", -1, make_png(4, 4, 1)),
        ("cut.png", -1, make_png(4, 4, 1)),
        ("null.png", 2, make_png(1, 1, 1)),
        ("new.png", 3, make_png(40, 1, 1)),
        ("new.png", 3, make_png(1, 40, 3)),
        ("new.png", 2, make_png(6, 6, 1)),
        ("new.png", 9, make_png(30, 30, 1)[:200]),
        ("caf\u00e9.png", 1, make_png(70, 33, 3)),
        ("not a png.txt", 1, make_png(5, 5, 1, filters=[4])),
        *(
            ("bad.png", 1, data)
            for data in (None, b"", b"text", make_png(3, 3, 1)[:20], make_png(3, 3, 4))
        ),
        *(
            ("bad.png", 1, make_png(3, 3, 1, **option))
            for option in ({"depth": 16}, {"colour_type": 3}, {"interlace": 1})
        ),
    ]
    for index, (name, days, data) in enumerate(deliveries):
        yield 2**40 + 3 * index, f"/archive/train/{name}", None, START + timedelta(
            days
        ), data


def manifest_lines(random):
    label_headers = ",".join(map(title, CONDITIONS))
    long_field = '"' + 'ab""c,' * 5000 + '"'
    files = {
        ("labels", "a.csv"): [
            "\r",
            f"\ufeff,Path,Sex,Path,Sex,{label_headers}\r",
            "0,p.png,F,second.png,M,1,-1.0,+.5, 2e-1 ,5.,NA,NaN,inf,0x10\r",
            '1," a,""b"" ",,,,"1","",1d,1 2,\t1,--1,1e,\u0661,1_0',
            "",
            "2",
            " ",
            "3,x" + "," * 12,
            "4,x" + "," * 13,
            '5,ab"c',
            '6,"open',
            '7,"a"b',
            '8, "a"',
            f"9,{long_field},,,,1",
            "\ufeff10,two\r\r",
            '"",""""',
        ],
        ("labels", "lacking.csv"): [f"path,{label_headers}", "p.png,1"],
        ("labels", "header only.csv"): [f"Path,{label_headers}"],
        ("labels", "bad header.csv"): [f'Path,a"b,{label_headers}', "p.png"],
        ("ids", "b.csv"): [
            '"Path",Extra,"Id"',
            *(
                f"p.png,,{field}"
                for field in (
                    "1",
                    " +2 ",
                    "-0",
                    "007",
                    "1.0",
                    "1e3",
                    "",
                    "x",
                    '"3"',
                    "1",
                )
            ),
            *(
                f",,{number}"
                for number in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1, "0" * 30 + "4")
            ),
            "short.png",
            "p.png,,1,",
        ],
        ("ids", "c.csv"): ["Id", "1"],
        ("ids", "blank.csv"): ["", "\ufeff\r"],
    }
    for (kind, name), lines in files.items():
        for line_no, line in zip(sorted(_sparse_numbers(random, len(lines))), lines):
            yield name, line_no, kind, line


def image_features(random):
    for name in FILE_NAMES:
        vector = random.normal(0, 1, 32).tolist()
        yield from [(f"train/{name}", vector)] * (20 if name == "3.png" else 1)
    invalid_vectors = [
        None,
        [],
        [1.0] * 31,
        [1.0] * 33,
        [None] + [1.0] * 31,
        [NAN] * 32,
        [1.0] * 31 + [-INF],
    ]
    for name, vector in zip(
        INVALID_FILE_NAMES + ["upper.png", "unlisted.png"], invalid_vectors
    ):
        yield from [(f"train/{name}", vector)] * 2
    yield "", [0.0] * 32


def saved_scores(random):
    score_sets = {
        ("solution", "all"): (25, [9, 9, 9, 3, 0, 10]),
        ("solution", "pneumonia"): (12, [1, 1, 0, 2]),
        ("solution", "fracture"): (19, [1]),
        ("solution", "Fracture"): (2, [1]),
        ("test", "all"): (6, [9, 9, 4]),
        ("test", "support_devices"): (15, [1, 1, 1, 0, 9]),
        ("", "a/b=007"): (3, [1]),
    }
    for set_key, (num_rows, widths) in score_sets.items():
        positions = random.permutation(
            list(product(BOUNDARY_INTEGERS, [-(2**31), 0, 70000, 2**31 - 1]))
        )[:num_rows].tolist()
        for position, width in zip(positions, cycle(widths)):
            yield *set_key, *position, [
                random.choice([0.25, 0.25, 1e-7, -3.3, 1e30, NAN, INF, None])
                for _ in range(width)
            ]


def epoch_scores(random):
    invalid_pairs = [
        (None, [1.0]),
        ([], []),
        ([1.0], [1.0, 0.0]),
        ([None], [1.0]),
        ([INF], [INF]),
        ([0.0] * 3, [0.0, NAN, 0.0]),
    ]
    invalid_pairs += [([1.0], []), ([1.0] * 9, [1.0])]
    for run_id, epoch, phase in product((1, 2**40), range(3), ("train", "val")):
        for sample_no in range(140 if run_id == 1 else 11):
            targets = random.choice([-1.0, 0.0, 1.0], [1, 9, 3][sample_no % 3])
            pair = (
                targets + random.choice([0.0, 0.02, -0.02, 0.5, -1.7], len(targets))
            ).tolist(), targets.tolist()
            pair = invalid_pairs[sample_no] if sample_no < len(invalid_pairs) else pair
            row = run_id, epoch, phase, sample_no // 128, sample_no, START, *pair
            yield from [row] * (1 + (sample_no % 4 == 0))
    for epoch, sample_no in product((4, 2, 7), range(4)):
        yield 3, epoch, "val", 0, sample_no, START, [0.5 + sample_no], [0.0]
    yield 4, 0, "val", 0, 0, START, [NAN], [0.0]
    yield 5, 0, "train", 0, 0, START, [3e38], [-3e38]


def training_runs(random):
    for run_id, condition_k in enumerate([4, 4, None, 0, 7, 12, 4, None, 2]):
        yield run_id, condition_k, [25, 2, 100][run_id % 3], START + timedelta(
            seconds=run_id // 2
        )


def run_history(random):
    epochs = [0, 1, 2, 5, 65535, 65536, 200000]
    for run_id, epoch, phase in product(
        (0, 1, 2, 3, 4, 5, 99), epochs, ("train", "val")
    ):
        if random.random() < 0.9 and (run_id % 2 or epoch <= 5):
            loss = random.choice(
                [0.5, 0.5, 0.1234565, 0.0078125, 0.9, 1e9, 4e12, NAN, INF, -INF, None]
            )
            acc = (
                0.0
                if run_id == 3
                else random.choice([0.1, 0.3, 0.3, 0.0, -1.0, NAN, INF, None])
            )
            elapsed_s = random.choice([29.75, 0.5, 59.5, -4.0, NAN, INF, None])
            yield from [(run_id, epoch, phase, loss, acc, elapsed_s, START)] * int(
                random.integers(1, 3)
            )
    yield 6, 0, "train", 0.5, 0.5, 119.5, START
    yield 98, 0, "val", None, None, 62.5, START


def epoch_params(random):
    for run_id, epoch in product((0, 1, 2, 3, 4, 5, 6, 7, 99), (-1, 0, 1, 2, 5, 65536)):
        num_outputs = 9 if run_id in (2, 7) else 1
        weight = (
            "fc.weight",
            [num_outputs, 32],
            random.normal(0, 0.1, num_outputs * 32).tolist(),
        )
        bias = ("fc.bias", [num_outputs], random.normal(0, 0.1, num_outputs).tolist())
        corrupt_params = [
            [],
            [weight],
            [weight, ("FC.bias", *bias[1:])],
            [weight, bias, ("extra", None, None)],
            [("fc.weight", [32, num_outputs], weight[2]), ("fc.bias", None, bias[2])],
            [
                ("fc.weight", [num_outputs, None], weight[2]),
                ("fc.bias", [num_outputs], None),
            ],
            [(*weight[:2], weight[2][1:]), (*bias[:2], [NAN] * num_outputs)],
            [(*weight[:2], [None] + weight[2][1:]), bias],
        ]
        for tensor in (
            corrupt_params[random.integers(len(corrupt_params))]
            if random.random() < 0.4
            else [weight, bias]
        ):
            yield run_id, epoch, *tensor


def _random_pixels(random, shape) -> np.ndarray:
    return random.integers(0, random.integers(40, 257), shape).astype(np.uint8)


def _sparse_numbers(random, count: int) -> list[int]:
    return random.permutation(
        (BOUNDARY_INTEGERS + [7 + 30011 * step for step in range(count)])[:count]
    ).tolist()


_TABLE_BUILDERS = (
    label_manifest,
    id_manifest,
    xray_images,
    image_files,
    manifest_lines,
    image_features,
    saved_scores,
    epoch_scores,
    training_runs,
    run_history,
    epoch_params,
)
