"""``python -m casewise FOLDER`` writes the quality report of a folder's tables.

The exit status is 0 if the report passes, 1 if a check failed and 2 if there is no report.
"""

import sys
import traceback

from casewise import build_session, jobs
from casewise.plans.outputs import exit_status


def main(arguments: list[str]) -> int:
    try:
        (folder,) = arguments
        report = jobs.quality_report(build_session(), folder)
        report.show(truncate=False)
        return exit_status(report)
    except Exception:
        traceback.print_exc()
        return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
