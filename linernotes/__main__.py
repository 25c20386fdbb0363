import sys

from linernotes.cli import main

sys.exit(main())
