import sys

from stopgauge.cli import main

sys.exit(main())
