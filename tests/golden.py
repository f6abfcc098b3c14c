"""Golden test data: a synthetic 16-line log with hand-computed results for every table."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from vaultloom.vault.model import LoadStamp

LOAD_STAMP = LoadStamp(datetime(2024, 7, 1))

LOG_CSV = """\
group_id,user_id,user_id_from,event,datetime
10,1,,create,2024-01-01 10:00:00
10,2,1,add,2024-01-02 11:00:00
10,2,1,add,2024-01-02 11:00:00
10,2,,leave,2024-01-03 12:00:00
20,2,,create,2024-02-01 09:00:00
20,3000000000,99,add,2024-02-02 09:00:00.123456
20,1,,add,
20,2,,create,2024-02-05 09:00:00
30,4,,add,2024-03-01 08:00:00
10,,,add,2024-03-02 08:00:00
,5,,add,2024-03-03 08:00:00
10,abc,,add,2024-03-04 08:00:00
10,6,,add,2024-13-45 00:00:00
10,7,,add
10,8,,add,2024-03-05 08:00:00,extra
"""

LOADED_ROWS = [
    (10, 1, None, "create", datetime(2024, 1, 1, 10)),
    (10, 2, 1, "add", datetime(2024, 1, 2, 11)),
    (10, 2, None, "leave", datetime(2024, 1, 3, 12)),
    (20, 2, None, "create", datetime(2024, 2, 1, 9)),
    (20, 3_000_000_000, 99, "add", datetime(2024, 2, 2, 9, 0, 0, 123_456)),
    (20, 1, None, "add", None),
    (20, 2, None, "create", datetime(2024, 2, 5, 9)),
]
MISSING_HUB_ROW = (30, 4, None, "add", datetime(2024, 3, 1, 8))
NULL_KEY_ROW = (10, None, None, "add", datetime(2024, 3, 2, 8))
STAGED_ROWS = [*LOADED_ROWS, LOADED_ROWS[1], MISSING_HUB_ROW, NULL_KEY_ROW]
VAULT_COUNTS = {
    "h_users": 4,
    "h_groups": 2,
    "l_user_group_activity": 5,
    "s_auth_history": 7,
}

# Late-arriving create event that supplies the hub record MISSING_HUB_ROW depends on.
LATE_CREATE_ROW = (30, 4, None, "create", datetime(2024, 2, 28, 8))
LATE_LOG_CSV = "30,4,,create,2024-02-28 08:00:00\n"
LATE_VAULT_COUNTS = {
    "h_users": 4,
    "h_groups": 3,
    "l_user_group_activity": 6,
    "s_auth_history": 9,
}


def deliver(
    root_dir: Path,
    delivery: int,
    text: str,
    object_key: str = "group_log.csv",
    part: int = 0,
) -> str:
    """Write one part file of an object under a store or landing root, and return that root."""
    partition_dir = root_dir / f"delivery={delivery}" / f"object_key={object_key}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / f"part-{part}").write_text(text, encoding="utf-8")
    return str(root_dir)
