from nestloom.cli import main

raise SystemExit(main())
