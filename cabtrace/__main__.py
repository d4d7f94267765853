from cabtrace.cli import main

main()
