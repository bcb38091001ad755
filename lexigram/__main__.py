import sys

from lexigram.cli import main

sys.exit(main())
