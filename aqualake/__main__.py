import sys

from aqualake.cli import main

sys.exit(main())
