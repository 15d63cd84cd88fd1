import sys

from carveout.cli import main

sys.exit(main())
