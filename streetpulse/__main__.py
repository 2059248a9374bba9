from streetpulse.cli import main

main()
