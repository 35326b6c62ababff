"""Run one named job over a folder of tables: `python -m emporium <job> <folder> [rows]`.

`python -m emporium --list` prints the job names.
"""

from __future__ import annotations

import sys

from emporium.plans import queries
from emporium.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, value in vars(queries).items()
        if callable(value) and not name.startswith("_") and getattr(value, "__module__", "").startswith("emporium.")
        and not isinstance(value, type)
    )


def main(argv: list[str]) -> int:
    if len(argv) == 1 and argv[0] == "--list":
        print("\n".join(job_names()))
        return 0
    if len(argv) not in (2, 3) or argv[0] not in job_names():
        print(__doc__.strip(), file=sys.stderr)
        return 2
    spark = build_session("emporium")
    rows = int(argv[2]) if len(argv) == 3 else 20
    getattr(queries, argv[0])(spark, argv[1]).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
