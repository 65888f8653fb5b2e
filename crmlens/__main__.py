import sys

from crmlens.cli import main

sys.exit(main())
