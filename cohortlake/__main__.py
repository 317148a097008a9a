import sys

from cohortlake.cli import main

sys.exit(main())
