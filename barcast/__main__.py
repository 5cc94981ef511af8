from barcast.cli import main

main()
