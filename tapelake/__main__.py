"""Entry point for `python -m tapelake` and spark-submit."""

import sys

from tapelake.cli import main

sys.exit(main())
