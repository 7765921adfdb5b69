"""Generate small synthetic Parquet logs that cover the edge cases the tables may contain.

Keys are skewed (a third of the rows share one hot key), many timestamps are tied, others fall within a
microsecond of a boundary, any column may be null, and IDs use all 64 bits.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from shoptrail.sources import shop_logs
from tests.rows import create_arrow_table

NUM_ROWS = 1500


def write_edge_case_logs(output_dir: Path) -> None:
    rng = random.Random(11)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.03 else value

    def choose_nullable(*values: object) -> object:
        return maybe_null(rng.choice(values))

    def random_int_key(upper_bound: int) -> int | None:
        return choose_nullable(
            2**63 - 1, rng.randrange(-2, upper_bound), rng.randrange(-2, upper_bound)
        )

    def random_string_key(upper_bound: int) -> str | None:
        return (
            ""
            if rng.random() < 0.03
            else choose_nullable(
                "hot",
                f"k{rng.randrange(upper_bound)}",
                f"k{rng.randrange(upper_bound)}",
            )
        )

    def random_timestamp() -> float | None:
        near_boundary = (
            rng.choice([0, 0, 0, 900, 1830, 86_400])
            + rng.randrange(-15, 15)
            + rng.choice([0, 0, 1e-6])
        )
        return 7 if rng.random() < 0.25 else maybe_null(near_boundary)

    row_factories = {
        shop_logs.BEHAVIOR_LOG: lambda: (
            random_int_key(40),
            random_int_key(30),
            choose_nullable(1, 2, 3),
            choose_nullable(
                "pv", "pv", "pv", "cart", "fav", "buy", "rebuy", "BUY", " pv"
            ),
            random_timestamp(),
        ),
        shop_logs.LOGIN_LOG: lambda: (
            random_int_key(40),
            random_string_key(900),
            choose_nullable(*["fail"] * 3, "success", "FAIL"),
            random_timestamp(),
        ),
        shop_logs.AD_CLICK_LOG: lambda: (
            random_int_key(40),
            choose_nullable(1, 1, 1, 2),
            choose_nullable("north", "North", "é", ""),
            "c",
            random_timestamp(),
        ),
        shop_logs.ORDER_LOG: lambda: (
            random_int_key(300),
            choose_nullable("create", "create", "pay", "PAY", "refund"),
            random_string_key(300),
            random_timestamp(),
        ),
        shop_logs.RECEIPT_LOG: lambda: (
            random_string_key(400),
            choose_nullable("card", "wallet", ""),
            random_timestamp(),
        ),
        shop_logs.MARKETING_LOG: lambda: (
            random_string_key(80),
            choose_nullable("CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL", "uninstall"),
            choose_nullable("store", "store", "store", "Ａ", "😀", ""),
            random_timestamp(),
        ),
    }
    for log, make_row in row_factories.items():
        sequence_numbers = rng.sample(range(-(10**12), 10**12), NUM_ROWS)
        rows = [
            (seq, *make_row()) if "seq" in log.schema.names else make_row()
            for seq in sequence_numbers
        ]
        pq.write_table(
            create_arrow_table(log.schema, rows), output_dir / f"{log.name}.parquet"
        )
