from rowproof.cli import main

raise SystemExit(main())
