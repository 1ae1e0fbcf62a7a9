from duecard.cli import main

main()
