from farelake.cli import main

raise SystemExit(main())
