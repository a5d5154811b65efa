import os

import pytest

from tarmac.__main__ import main
from test_device import BAD, GOOD


def test_device_report_command(spark, scratch):
    log = os.path.join(scratch, "log.txt")
    with open(log, "w", encoding="utf-8") as f:
        f.write("\n".join(GOOD + BAD[:2]) + "\n")
    out = os.path.join(scratch, "hist")
    assert main(["device-report", "--input", log, "--output", out, "--lenient", "--order", "sorted"]) == 0
    text = "".join(open(os.path.join(out, n), encoding="utf-8").read() for n in sorted(os.listdir(out)) if n.startswith("part-"))
    assert text.splitlines() == ["RC-W1, 3", "C-G-RC-W1-Y1, 2", " W1-RC, 1"]
    with pytest.raises(Exception, match="malformed wiring line"):
        main(["device-report", "--input", log, "--output", os.path.join(scratch, "strict")])
