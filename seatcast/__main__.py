from seatcast.cli import main

main()
