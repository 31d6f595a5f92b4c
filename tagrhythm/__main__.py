from tagrhythm.cli import main

main()
