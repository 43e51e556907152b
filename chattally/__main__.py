from chattally.cli import main

main()
